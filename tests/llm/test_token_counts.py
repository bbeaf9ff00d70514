import json
import random

import pytest
from sentencepiece import SentencePieceProcessor

from ovenlog.llm.token_counts import count_tokens
from ovenlog.llm.vocabularies import read_definition, tokenizer_path
from tests.llm.brute_force import tokenize
from tests.llm.support import EDGE_CASE_DOCUMENTS, to_multiset, create_documents_df

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"

# Fragments for synthetic texts: contractions, whitespace variants, special tokens, and recent Unicode characters.
FRAGMENTS = [
    *"ab É ß 漢 7 ² ٣ . ! ' 's 'S 'll 're <| |> <|endoftext|> <|startoftext|>".split(),
    *"  \n\t\r\x0b\x1c\x85\xa0\u0301\u180e\u200b\u2028\u3000\ufeff\U0001f950\U0001fae8\U00031350\U0001e4f1",
]


def expected_token_counts(tokenizer_name, rows):
    return to_multiset(
        (doc_id, len((text or "").encode()), len(tokenize(tokenizer_name, text)))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("name", "max_common"), [(BYTE_LEVEL, 0), (BYTE_LEVEL, 40), (WORD_LEVEL, 10**6)]
)
def test_counts_match_tokenizer_regardless_of_broadcast_size(
    spark, as_on_a_cluster, name, max_common
):
    rng = random.Random(max_common)
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=n % 14))) for n in range(3000)
    ]
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), tokenizer_path(name), max_common)
    ) == expected_token_counts(name, rows)


def test_sentencepiece_counts_match_full_text_encoding(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(0)
    fragments = [
        *FRAGMENTS,
        " ",
        "   ",
        " " * 17,
        "\u2581",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, "".join(rng.choices(fragments, k=n % 14))) for n in range(3000)
    ]
    encode = SentencePieceProcessor(model_file=path).encode
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), path, max_common=40),
        "doc_id",
        "n_tokens",
    ) == to_multiset((doc_id, len(encode(text or ""))) for doc_id, text in rows)


def test_rejects_sentencepiece_model_that_normalizes_text(spark, monkeypatch):
    monkeypatch.setattr(
        SentencePieceProcessor, "normalize", lambda _, text: text.lower()
    )
    with pytest.raises(ValueError, match="normalise nothing"):
        count_tokens(
            create_documents_df(spark, []), tokenizer_path("piece_bpe_32k.model")
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    assert to_multiset(
        count_tokens(create_documents_df(spark, rows), tokenizer_path(BYTE_LEVEL))
    ) == expected_token_counts(BYTE_LEVEL, rows)


def test_rejects_context_dependent_pre_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(read_definition(tokenizer_path(BYTE_LEVEL)))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(create_documents_df(spark, []), str(tmp_path / "prefixing.json"))
