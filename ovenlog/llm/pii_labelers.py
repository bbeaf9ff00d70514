"""Patterns that find PII candidates, and the labelers that vote on them.

A candidate is a struct with the matched text (``found``) and its context (``before`` and ``after``).
A vote is true, false, or null to abstain. Patterns never backtrack or recurse over a long run of characters.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

from ovenlog.llm.stop_words import STOP_WORDS


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common English, French, German and Spanish names, and well-known components of other PII.
GIVEN_NAMES = _any_of(
    "Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma "
    "Francisco François Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan "
    "Julia Jürgen Karen Klaus Laura Linda Lucía Lukas Manuel Margaret Maria María Marie Mary Matthew Michael Michel "
    "Monika Nathalie Nicolas Olivia Pablo Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie "
    "Stefan Susan Thomas Ursula William Wolfgang"
)
SURNAMES = _any_of(
    "Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García Garcia González Hoffmann "
    "Jackson Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez "
    "Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber Williams Wilson"
)
STREET_WORDS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way"
)
TOP_LEVEL_DOMAINS = _any_of(
    "at be ca ch com de edu es eu fr gov info io mx net org uk us"
)
KEY_PREFIXES = _any_of("AKIA ASIA AIza ghp_ gho_ glpat- sk_live_ xoxb- xoxp-")

# Context cues: words that precede a specific kind of PII, and words that precede non-PII values.
TITLES = _any_of(
    "Mr Mrs Ms Mx Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra Dear Contact"
)
MAIL_CUES = _any_of("e-?mail mail mailto write contact reach courriel correo")
PHONE_CUES = _any_of(
    "phone telephone tel call mobile cell fax telefon téléphone teléfono"
)
SECRET_CUES = _any_of(
    "password passwd passwort pwd secret token api[_-]?key access[_-]?key"
)
NON_PII_CUES = _any_of(
    "version release build isbn order invoice serial sku part section chapter price total"
)

_CAPITALISED = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_OBFUSCATED_AT = r" ?[\[(]at[\])] ?"
_OBFUSCATED_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_IPV4_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


class PiiKind(NamedTuple):
    """A kind of PII, with its candidate pattern and the settings used by the labelers.

    ``needs`` is a cheap prefilter regex: only texts that match it are searched for ``pattern``. A
    candidate of a base kind is reported if it passes ``is_well_formed``, and dropped otherwise.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    is_well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    is_base: bool = False


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _passes_luhn(found: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return when(value > 9, value - 9).otherwise(value)

    reversed_digits = regexp_extract_all(reverse(found), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
    )
    return length(_extract_digits(found)).between(12, 19) & (checksum % 10 == 0)


def _full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda found: found.rlike(rf"\A(?:{pattern})\z")


PII_KINDS = (
    PiiKind(
        "email",
        needs="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=MAIL_CUES,
        is_well_formed=lambda found: lit(True),
        listed=rf"(?i)\.{TOP_LEVEL_DOMAINS}$",
        is_base=True,
    ),
    PiiKind(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues=_any_of("ip address host server client from"),
        is_well_formed=_full_matcher(rf"{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}"),
        is_base=True,
    ),
    PiiKind(
        "card",
        needs="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        cues=_any_of("card visa mastercard amex karte carte tarjeta"),
        is_well_formed=_passes_luhn,
        listed="^(?:4|5[1-5]|3[47]|6011).{11}",
        is_base=True,
    ),
    PiiKind(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=PHONE_CUES,
        is_well_formed=lambda found: length(_extract_digits(found)).between(9, 15),
        listed=r"^\+(?:1|3[1-49]|4[1349]|52|61|81|86|91)",
        is_base=True,
    ),
    PiiKind(
        "spelled_email",
        needs=r"[\[(]at",
        pattern=rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        cues=MAIL_CUES,
        is_well_formed=_full_matcher(".*[^A-Za-z][A-Za-z]{2,12}"),
        listed=rf"(?i)\b{TOP_LEVEL_DOMAINS}$",
    ),
    PiiKind(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3}(?![0-9])",
        cues=PHONE_CUES,
        is_well_formed=lambda found: when(
            ~length(_extract_digits(found)).between(7, 11), False
        ).when(
            _full_matcher(
                r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}"
            )(found),
            True,
        ),
    ),
    PiiKind(
        "national_id",
        needs="[0-9]",
        pattern="(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        cues=_any_of("ssn security taxpayer tin"),
        is_well_formed=_full_matcher("(?!000|666|9)...-(?!00)..-(?!0000)...."),
    ),
    PiiKind(
        "address",
        needs="[0-9]",
        pattern=rf"(?<![0-9])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        cues=_any_of("address lives? living resides? ship deliver"),
        listed=f" {STREET_WORDS}(?: |$)",
    ),
    PiiKind(
        "secret",
        needs="[=:_-]|[A-Z]I[Az]",
        pattern=rf"\b{KEY_PREFIXES}[\w-]{{16,}}+"
        rf"|(?<=[=:\"' ])(?<=(?i:{SECRET_CUES})[\"']? ?[=:] ?[\"']?)[^\s\"']{{6,}}+",
        cues=SECRET_CUES,
        is_well_formed=_full_matcher(
            rf"{KEY_PREFIXES}.*|(?=.*[0-9])(?=.*[A-Za-z])[^()<>{{}}]{{8,}}"
        ),
        listed=f"^{KEY_PREFIXES}",
    ),
    PiiKind(
        "name",
        needs=r" \p{Lu}(?<=\p{Ll}..)",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{TITLES} )(?:{GIVEN_NAMES} ){{0,2}}"
        rf"({_CAPITALISED})(?! {GIVEN_NAMES} \p{{Lu}})(?: \p{{Lu}}\.)? (?!(?:\1|{TITLES})\b){_CAPITALISED}",
        cues=_any_of(f"{TITLES} name named signed regards sincerely patient customer"),
        listed=f"^{GIVEN_NAMES}[ -]",
    ),
)


def _label_format(kind: PiiKind, candidate: Column) -> Column | None:
    return kind.is_well_formed and kind.is_well_formed(candidate["found"])


def _label_placeholder(kind: PiiKind, candidate: Column) -> Column:
    return when(
        candidate["found"].rlike(
            r"([0-9])(?:[ .-]?\1){7}|123-?45-?6789|(?i:xxxx|changeme)|\*{4}"
        ),
        False,
    )


def _label_known_part(kind: PiiKind, candidate: Column) -> Column | None:
    return kind.listed and when(candidate["found"].rlike(kind.listed), True)


def _label_known_surname(kind: PiiKind, candidate: Column) -> Column | None:
    return (
        when(candidate["found"].rlike(f"[ -]{SURNAMES}$"), True)
        if kind.name == "name"
        else None
    )


def _label_common_word(kind: PiiKind, candidate: Column) -> Column | None:
    pattern = rf"(?iu)(?:^| ){_any_of(' '.join(sorted(STOP_WORDS)))}(?: |$)"
    return (
        when(candidate["found"].rlike(pattern), False)
        if kind.name in ("name", "address")
        else None
    )


def _label_context_cue(kind: PiiKind, candidate: Column) -> Column:
    return when(
        candidate["before"].rlike(
            rf"(?iu)(?<!\p{{L}}){kind.cues}(?: \p{{L}}+){{0,2}}\W{{0,5}}\z"
        ),
        True,
    )


def _label_non_pii_cue(kind: PiiKind, candidate: Column) -> Column:
    return when(
        candidate["before"].rlike(rf"(?i)\b{NON_PII_CUES}(?: no| number)?\W{{0,3}}\z"),
        False,
    )


def _label_embedded(kind: PiiKind, candidate: Column) -> Column:
    is_embedded = candidate["before"].rlike(r"(?:[\w/]|[0-9][.,-])\z") | candidate[
        "after"
    ].rlike(r"\A(?:\w|[./-][0-9])")
    return when(is_embedded, False)


# A labeler returns None for kinds it does not apply to.
LABELERS: dict[str, Callable[[PiiKind, Column], Column | None]] = {
    "regex_form": _label_format,
    "regex_placeholder": _label_placeholder,
    "gazetteer_known_part": _label_known_part,
    "gazetteer_surname": _label_known_surname,
    "gazetteer_ordinary_word": _label_common_word,
    "context_cue": _label_context_cue,
    "context_harmless_cue": _label_non_pii_cue,
    "context_embedded": _label_embedded,
}
