"""Split text on candidate PII mentions using built-in Spark functions.

A single fixed regex matches identifiers by format or label, names in caseless scripts by context,
and every capitalized word. :mod:`seatwright.llm.names` then decides which of those words are names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwright.llm import name_lists as lists


def build_alternation(words: Iterable[str] | Mapping[int, Iterable[str]]) -> str:
    """Build a regex matching any of the words, grouped by first letter to limit the branches tried per position."""
    words = sorted(
        chain(*words.values()) if isinstance(words, Mapping) else words, reverse=True
    )
    groups = (
        f"{re.escape(first)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for first, group in groupby(words, lambda word: word[0])
    )
    return f"(?:{'|'.join(groups) or '(?!)'})"


# These scripts put no spaces around embedded values, so their letters are treated as word boundaries.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD_CHAR = rf"[0-9A-Za-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]"
_START = f"(?<![a-z])(?<!{_WORD_CHAR})"
_END = f"(?!{_WORD_CHAR})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_EMAIL_LOCAL_PART = rf"(?<![0-9A-Za-z][._%+-]){_WORD_CHAR}[._%+\-{_WORD_CHAR}]*+|(?=\p{{Lo}})(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]++"
_DOMAIN = rf"(?:[-{_WORD_CHAR}]++\.(?={_WORD_CHAR}))++(?!\d){_WORD_CHAR}{{2,}}+|[{_UNSPACED_SCRIPTS}]++\.(?:[a-z]++|\p{{Lo}}{{2}})"
_IBAN_GROUP = r" (?=[A-Z]{0,3}\d)[A-Z\d]"
_STREET_WORD = r" \p{Lu}\p{Ll}++"

# Issuer-specific access key prefixes, which surrogates preserve.
KEY_PREFIX = r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abp]-|[rs]k_(?:live|test)_|sk-|hf_|AIza|eyJ"

# Regex for each identifier kind; the first match takes precedence.
IDENTIFIER_PATTERNS = {
    "email": f"(?:{_EMAIL_LOCAL_PART})@(?:{_DOMAIN})",
    "access_key": rf"(?<![_-])(?:{KEY_PREFIX})(?=[\w-]{{16}})(?=[a-z_-]*+[A-Z\d])[\w-]++(?:\.[\w-]{{8,}}+)*+",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": (
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}|{_HEXTET}:(?::{_HEXTET}){{2,6}}"
    ),
    "hardware_address": r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{4}(?=[A-Z]?\d{5})[A-Z\d]{7,26}"
        rf"| [A-Z\d]{{4}}(?:{_IBAN_GROUP}{{4}}){{1,6}}{_IBAN_GROUP}{{1,4}})"
    ),
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}|\d{3}\.\d{3}\.\d{3}-\d{2}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\) ?\d{3,5}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}|\d{3}[ .-]\d{3}[ .-]\d{4}"
        r"|(?<!\d[ .-])(?:0\d{2,3}[ -]\d{3,4}[ -]\d{4}|0[1-9](?:[ .]\d\d){4}|\d\d 9\d{4}-\d{4})(?![ .-]\d)"
    ),
    "street": (
        rf"\d{{1,5}}[A-Z]?(?:{_STREET_WORD}){{1,3}}? {build_alternation(lists.STREET_SUFFIXES)}"
        rf"|{build_alternation(lists.STREET_PREFIXES)}(?:(?: {build_alternation(lists.PARTICLES)}){{0,2}}{_STREET_WORD}){{1,4}},? \d{{1,5}}"
    ),
}

# Values identified only by a preceding label, as (kind, label, value). An unquoted plain word after a colon, such as
# "required", is treated as prose; any other password extends to the next space or quote and may contain any symbol.
_PADDING = r"[ \t]{0,8}"
_PASSWORD_LABEL = (
    f"""(?i:password|passphrase|passwort|passwd|pwd|senha|contraseña)["']?{_PADDING}"""
)
_SPOKEN, _OPTION = " password is ", "--password "
_PLAIN_WORD = r"\p{L}\p{Ll}*+\p{P}?(?!\S)"
_UNQUOTED_VALUE = r"""(?!["'])\S*[^\s"',;.)]"""
_TOKEN = r"""(?=[^\s"']{8})(?=[^\s"'\d=:]*+\d)[^\s"']*[^\s"',;.)]"""
_BASE64 = "[A-Za-z0-9+/=]"
LABELLED_PATTERNS = [
    ("secret", f'{_PASSWORD_LABEL}[=:]{_PADDING}"', r'[^"\n]++'),
    ("secret", f"{_PASSWORD_LABEL}[=:]{_PADDING}'", r"[^'\n]++"),
    ("secret", f"{_PASSWORD_LABEL}={_PADDING}", f"(?!=){_UNQUOTED_VALUE}"),
    (
        "secret",
        f"(?:{_PASSWORD_LABEL}:{_PADDING}|{_SPOKEN}|{_OPTION})",
        f"(?!--|{_PLAIN_WORD}){_UNQUOTED_VALUE}",
    ),
    (
        "secret",
        f"""(?i:(?:secret|token|key)["']?{_PADDING}[=:]{_PADDING}["']?|bearer )""",
        _TOKEN,
    ),
    ("secret", "(?i:authorization: basic )", f"{_BASE64}{{8,}}+"),
    (
        "national_id",
        r"(?i:cpf|ssn|dni|nif|passport)[ :#=] ?",
        r"(?:\d{8,}+|[A-Z]{1,2}\d{6,}+|\d{3} \d\d \d{4})",
    ),
    (
        "phone",
        r"(?i:phone|tel|telefone|teléfono|mobile|celular|fax)[ .:=] ?",
        r"\d(?:[ .-]?\d){6,}+",
    ),
]

# Secrets embedded in a larger structure, as (prefix, value): the password in a URL and the body of a private key.
_NEW_LINE = r"(?:\r?\n|\\n)\h*+"
_ENCLOSED_SECRET_PATTERNS = [
    (r"://[\w.%+-]{0,32}:", r"""[^\s/?"']+(?=@)"""),
    (
        "PRIVATE KEY-----",
        rf"(?={_NEW_LINE}{_BASE64}{{16}})(?:{_NEW_LINE}{_BASE64}++(?![^\r\n\\]))++",
    ),
]

# Kinds compared by their digits only, ignoring separators.
NUMERIC_KINDS = ["card", "national_id", "phone"]

# Number of trailing phone digits that are the same with or without a country code or trunk prefix.
_PHONE_LINE_DIGITS = 10

_CASELESS_WORD = rf"\p{{Lo}}[\p{{Lo}}\p{{M}}]*+{_END}"
_CHINESE_NAME_START = rf"[{lists.CHINESE_SURNAMES}]\p{{IsHan}}"
_TRAILING_TITLE_LOOKAHEAD = f"(?= ?{build_alternation(lists.TRAILING_TITLES)})"
_INITIALS = r"(?=.\.)(?<!\b\p{Lu}\. ?)(?:\p{Lu}\. ?(?=\p{Lu}\.))*+\p{Lu}\.(?= ?\p{Lu})"
_TITLE = f"(?iu:{build_alternation(title.rstrip('.') for title in chain(*lists.TITLES.values()))}){_END}"
_CAPITALISED = rf"(?!{_TITLE})(?:{_INITIALS}|(?:\p{{Lu}}['’])?\p{{Lu}}[\p{{Lu}}\p{{Ll}}\p{{M}}]++{_END})"

# Separator allowed between two words of the same name.
JOINER = rf"(?:[ \xa0]{build_alternation(lists.PARTICLES + lists.CASELESS_PARTICLES)}(?=[ \xa0-])){{0,3}}(?: [dl]['’]|[ \xa0-])?"

# Cheap lookarounds that skip the expensive alternations. Most positions are mid-word or start a plain word in prose.
_MENTION_START_GUARD = (
    r"(?<![a-zß-ÿ])(?!(?<=[^= \t] )[a-zß-ÿ]++[,.]?\s)"
    rf"(?!(?=[^\x00-\xff])(?:(?<=\p{{Ll}})|(?<=\p{{IsHan}})[\p{{IsHan}}&&[^{lists.CHINESE_SURNAMES}]]))"
)
_LABELLED_VALUE_GUARD = (
    r"""(?=\S)(?:(?=\d)(?<!\d)|(?=[A-Z]{1,2}\d)(?<!\w)|(?<=[=:"'\t]|[=:sSrRcCd \t] ))"""
)
# Every identifier or caseless name contains a character in this class; A, J and - count only for access key prefixes.
_PREFILTER_PATTERN = r"[\d@:=_\p{Lo}AJ-](?:(?<![AJ-])|[\w-]{16})"


class PiiScanner:
    """Regex-based PII scanner configured with a list of given names."""

    def __init__(self, given_names: Mapping[int, Iterable[str]]):
        listed_names = list(chain(*given_names.values()))
        labelled_value = "|".join(
            f"(?<={label}){value}" for _, label, value in LABELLED_PATTERNS
        )
        identifier = "|".join(IDENTIFIER_PATTERNS.values())
        enclosed_secret = "|".join(
            f"(?<={prefix[-1]})(?<={prefix}){value}"
            for prefix, value in _ENCLOSED_SECRET_PATTERNS
        )
        definite_pii = f"{enclosed_secret}|{_LABELLED_VALUE_GUARD}(?:{labelled_value})|{_START}(?:{identifier}){_END}|{_caseless_name_pattern(listed_names)}"
        given_name = f"(?iu:{build_alternation(name for name in listed_names if name != name.lower())}){_END}"
        uppercase_start = rf"(?=\p{{Lu}}){_START}"
        after_introduction = (
            rf"(?<=[^.] )(?<=(?i:{build_alternation(lists.INTRODUCTIONS)}) )"
        )
        name_cue = rf"{_TITLE}|{given_name}|{_CAPITALISED}{JOINER}\p{{Lu}}|{after_introduction}"
        self._mention = (
            f"{_MENTION_START_GUARD}(?:{definite_pii}|{uppercase_start}{_CAPITALISED})"
        )
        self._certain = f"{_MENTION_START_GUARD}(?:{definite_pii})"
        self._telling = f"{uppercase_start}(?:{name_cue})"

    def is_promising(self, text: Column) -> Column:
        """Check whether the text may contain PII. Isolated capitalized words with no name cue do not count."""
        passes_prefilter = (
            text.rlike(_PREFILTER_PATTERN)
            | text.contains(_SPOKEN)
            | text.contains(_OPTION)
        )
        return passes_prefilter & text.rlike(self._certain) | text.rlike(self._telling)

    def mentions(self, text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(self._mention), 0)

    def gaps(self, text: Column) -> Column:
        """Return the text segments before each mention and after the last one."""
        return F.split(text, self._mention, -1)


def _caseless_name_pattern(listed_names: list[str]) -> str:
    """Build the regex for caseless names: a listed name, the word after one or after a title, or a surname in context."""
    given_name = build_alternation(
        name for name in listed_names if name == name.lower()
    )
    title = build_alternation(lists.CASELESS_TITLES)
    particle = build_alternation(lists.CASELESS_PARTICLES)
    name_cue = rf"{given_name}|{title}|{particle}|{title} [\p{{Lo}}\p{{M}}]{{2,16}}"
    after_cue = f"(?<= )(?<={_START}(?:{name_cue}) )(?!{particle} )"
    patterns = [
        rf"{_CHINESE_NAME_START}{{0,2}}?{_TRAILING_TITLE_LOOKAHEAD}",
        rf"(?<!\p{{IsHan}})(?:{_CHINESE_NAME_START}{{2}}(?!\p{{IsHan}})|\p{{IsHan}}{{2,5}}?(?=さん|様))",
        rf"(?<={build_alternation(lists.CHINESE_INTRODUCTIONS)}){_CHINESE_NAME_START}{{1,2}}",
        rf"(?<!\p{{IsHangul}})[{lists.KOREAN_SURNAMES}]\p{{IsHangul}}{{2}}{_TRAILING_TITLE_LOOKAHEAD}",
        f"{_START}(?:{given_name}{_END}|{after_cue}{_CASELESS_WORD})",
    ]
    return rf"(?=\p{{Lo}})(?:{'|'.join(patterns)})"


def detect_kind(mention: Column, text_before: Column) -> Column:
    """Detect a mention's identifier kind from its format and the preceding text. Any word is classified as ``name``."""
    kind_cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
    ]
    for kind, label, value in LABELLED_PATTERNS:
        kind_cases.append(
            F.when(
                text_before.rlike(rf"{label}\z") & mention.rlike(f"^(?:{value})$"), kind
            )
        )
    is_plain_word = mention.rlike(r"^\p{Lu}\p{Ll}*+$") & ~text_before.rlike(
        rf"""[="']{_PADDING}\z"""
    )
    is_enclosed = text_before.rlike(
        "|".join(rf"{prefix}\z" for prefix, _ in _ENCLOSED_SECRET_PATTERNS)
    )
    fallback_kind = F.when(
        mention.rlike(r"^[\p{Lu}\p{Lo}][\p{L}\p{M}'’. ]*+$"), "name"
    ).otherwise("secret")
    return (
        F.when(is_enclosed, "secret")
        .when(is_plain_word, "name")
        .otherwise(F.coalesce(*kind_cases, fallback_kind))
    )


def normalize_entity(mention: Column, kind: Column) -> Column:
    """Normalize a mention to the canonical form shared by all variants of the same entity."""
    digits = _extract_digits(mention)
    line_digits = F.right(digits, F.lit(_PHONE_LINE_DIGITS))
    normalized_text = F.lower(
        F.when(kind == "iban", F.replace(mention, F.lit(" "))).otherwise(mention)
    )
    return (
        F.when(kind == "phone", line_digits)
        .when(kind.isin(NUMERIC_KINDS), digits)
        .otherwise(normalized_text)
    )


def dialling_prefix(mention: Column, kind: Column) -> Column:
    """Return the leading phone digits that normalization drops, or an empty string for other kinds."""
    digits = _extract_digits(mention)
    return F.when(
        kind == "phone", F.left(digits, F.length(digits) - _PHONE_LINE_DIGITS)
    ).otherwise("")


def _extract_digits(mention: Column) -> Column:
    return F.regexp_replace(mention, r"\D", "")
