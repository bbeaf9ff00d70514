"""Brute-force reference implementations of the operators, for small in-memory inputs."""

import html
import re
import struct
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from ovenlog.llm.vocabularies import tokenizer_path

Documents = Iterable[tuple[int | None, str | None]]

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def tokenize(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def pieces(name: str, docs: Documents, max_length: int) -> list[tuple]:
    """Return the document id, piece index, start offset, length and checksum of each chunk of tokens."""
    rows = []
    for doc_id, text in docs:
        token_ids = [*tokenize(name, text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            chunk = token_ids[start : start + max_length]
            rows.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    return rows


def min_bin_count(sizes: Sequence[int], capacity: int) -> int:
    @cache
    def min_extra_bins(remaining: tuple[int, ...], free_space: int) -> int:
        bin_counts = (
            (size > free_space)
            + min_extra_bins(
                remaining[:i] + remaining[i + 1 :],
                (capacity if size > free_space else free_space) - size,
            )
            for i, size in enumerate(remaining)
        )
        return min(bin_counts, default=0)

    return min_extra_bins(tuple(sorted(sizes)), 0)


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles)
    )
    return int(
        "0"
        + "".join(
            str(int(2 * bits.count("1") > len(shingles))) for bits in bit_columns
        ),
        2,
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using all-pairs Hamming distance."""
    labels: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbors = [
                other
                for other in fingerprints.keys() - labels
                if (fingerprint ^ fingerprints[other]).bit_count() <= max_distance
            ]
            labels.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return labels


def plain_words(text: str | None) -> str:
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])


def find_verbatim_leaks(docs: Documents, items: Iterable[str | None]) -> set[int]:
    normalized_items = [words for words in map(plain_words, items) if words.strip()]
    normalized_docs = ((doc_id, plain_words(text)) for doc_id, text in docs)
    return {
        doc_id
        for doc_id, words in normalized_docs
        if any(item in words for item in normalized_items)
    }


def common_subsequence(first: Sequence, second: Sequence) -> int:
    row = [0] * (len(second) + 1)
    for left in first:
        prev_row, row = row, [0]
        for j, right in enumerate(second):
            row.append(
                prev_row[j] + 1 if left == right else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def extract_article(page: str) -> str:
    """Extract the heading and paragraphs from a page whose single ``article`` element contains nothing else."""
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255
                for octet in matched_text.split(".")
            )
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = (
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])
