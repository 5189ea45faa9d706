"""Generate realistic surrogate values for PII using built-in Spark functions.

The expressions read the ``kind``, ``entity`` and ``seed`` columns, plus the columns of :func:`build_style_table`.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm import name_lists as lists
from seatwright.llm import personal_data
from seatwright.llm.name_lists import FEMININE, MASCULINE, UNKNOWN
from seatwright.operators.frames import create_summary_df

# After this many attempts, treat the format as exhausted and make surrogates longer than the original value.
_FORMAT_PRESERVING_DRAWS = 6
# After this many attempts, treat the given-name list as exhausted and generate synthetic names.
_NAME_LIST_DRAWS = 3

SCRIPTS = """
    Han Hangul Hiragana Katakana Cyrillic Greek Armenian Georgian Arabic Hebrew Devanagari Bengali Gurmukhi Gujarati
    Tamil Telugu Kannada Malayalam Sinhala Thai Lao Khmer Myanmar Tibetan Ethiopic Latin
""".split()

# Replacement characters for each character class; the first matching class is used.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiou]": "aeiou",
    "[a-z]": "bcdfghjklmnpqrstvwxyz",
    "[!#$%&*?^~]": "!#$%&*?^~",
}

# Consonants and vowels for synthetic names. Other scripts allow any letter in any position.
SYLLABLE_LETTERS = {
    "Latin": ("bdfgklmnprstv", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτ", "αειο"),
    "Armenian": ("բգդլկմնպսվտր", "աեիո"),
    "Georgian": ("ბგდვკლმნრსტ", "აეიოუ"),
}

# Feminine, masculine and neutral suffixes for synthetic given names (True) and surnames (False).
NAME_ENDINGS = {
    ("Latin", True): ("na", "no", "n"),
    ("Latin", False): ("r", "r", "r"),
    ("Cyrillic", True): ("на", "н", "н"),
    ("Cyrillic", False): ("нова", "нов", "нко"),
    ("Greek", True): ("να", "νος", "ν"),
    ("Greek", False): ("δου", "δης", "γλου"),
    ("Armenian", True): ("նուհի", "ն", "ն"),
    ("Armenian", False): ("նյան", "նյան", "նյան"),
    ("Georgian", False): ("ძე", "ძე", "ძე"),
    ("Arabic", True): ("ة", "", ""),
    ("Hebrew", True): ("ה", "", ""),
    ("Devanagari", True): ("ा", "", ""),
}

_STYLE_SCHEMA = (
    "script string, given boolean, gender int, letters string, "
    "opening string, consonants string, vowels string, ending string, stand_ins array<string>"
)


def detect_script(entity: Column) -> Column:
    """Return the first of :data:`SCRIPTS` found in the entity, or ``Other``, whose surrogates reuse its letters."""
    return F.coalesce(
        *(F.when(entity.rlike(rf"\p{{Is{script}}}"), script) for script in SCRIPTS),
        F.lit("Other"),
    )


def infer_gender_from_ending(entity: Column, is_given_name: Column) -> Column:
    """Infer gender from the name's suffix when no title or listed name gives it. Latin surnames have no gender."""
    return (
        F.when(
            entity.rlike(r"(?:[аяαάηήةה]|ου)$") | is_given_name & entity.endswith("a"),
            FEMININE,
        )
        .when(
            entity.rlike(r"[внйрςσ]$") | is_given_name & entity.endswith("o"), MASCULINE
        )
        .otherwise(UNKNOWN)
    )


def build_style_table(
    spark: SparkSession, given_names: Mapping[int, Iterable[str]]
) -> DataFrame:
    """Build the surrogate style lookup table, keyed by ``script``, ``given`` and ``gender`` (about 160 rows)."""
    rows = []
    for script, is_given_name, gender in product(
        [*SCRIPTS, "Other"], (True, False), (FEMININE, MASCULINE, UNKNOWN)
    ):
        letters = (
            lists.CHINESE_GIVEN[gender]
            if script == "Han"
            else _letters_by_script().get(script)
        )
        consonants, vowels = SYLLABLE_LETTERS.get(script, (letters, letters))
        first_letters = {
            "Han": lists.CHINESE_SURNAMES,
            "Hangul": lists.KOREAN_SURNAMES,
        }.get(script, consonants)
        ending = dict(
            zip(
                (FEMININE, MASCULINE, UNKNOWN),
                NAME_ENDINGS.get((script, is_given_name), ()),
            )
        ).get(gender, "")
        candidates = sorted(
            name.lower()
            for name in given_names.get(gender, ())
            if is_given_name and _letter_script(name[0]) == script
        )
        rows.append(
            (
                script,
                is_given_name,
                gender,
                letters,
                first_letters,
                consonants,
                vowels,
                ending,
                candidates,
            )
        )
    return create_summary_df(spark, rows, _STYLE_SCHEMA)


def generate_surrogate(attempt: int) -> Column:
    """Generate a surrogate that resembles ``entity``, derived deterministically from ``seed``."""
    kind, entity = F.col("kind"), F.col("entity")
    extra_length = max(attempt + 1 - _FORMAT_PRESERVING_DRAWS, 0)
    is_name = kind == "name"
    prefix = F.when(
        kind == "access_key",
        F.regexp_extract(entity, f"^(?i:{personal_data.KEY_PREFIX})", 0),
    )
    prefix = prefix.when(
        kind.isin("iban", "street"), F.regexp_extract(entity, "^[a-z]*", 0)
    )
    prefix = prefix.when(
        kind.isin("card", "phone"), F.left(entity, F.lit(1))
    ).otherwise("")
    suffix = F.when(kind == "email", F.regexp_extract(entity, r"\.[^.]*$", 0)).when(
        is_name, "."
    )
    suffix = suffix.when(
        kind == "street", F.regexp_extract(entity, " [a-z]+$", 0)
    ).otherwise("")
    body = entity.substr(
        F.length(prefix) + 1, F.length(entity) - F.length(prefix) - F.length(suffix)
    )
    padding = F.repeat(
        F.when(is_name, F.left(entity, F.lit(1))).otherwise("0"), extra_length
    )

    def apply_format_rules(randomized: Column) -> Column:
        return (
            F.when(kind == "card", _with_luhn_check_digit(randomized, entity))
            .when(kind == "iban", _with_iban_check_digits(randomized, entity))
            .when(kind == "street", F.regexp_replace(randomized, r"(?<!\d)0", "1"))
            .when(
                entity.startswith("\\n"), F.regexp_replace(randomized, r"\\.", r"\\n")
            )
            .otherwise(randomized)
        )

    return (
        F.when(is_name & ~entity.endswith("."), _generate_name(attempt, extra_length))
        .when(kind == "ipv4", _generate_ipv4(entity, keeps_widths=not extra_length))
        .otherwise(
            F.transform(
                F.array(
                    F.concat(prefix, _randomize_chars(F.concat(body, padding)), suffix)
                ),
                apply_format_rules,
            )[0]
        )
    )


def match_mention_format(mention: Column, surrogate: Column) -> Column:
    """Format the surrogate with the separators and letter case of the mention."""

    def match_case(new_char: Column, old_char: Column) -> Column:
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    def with_separators(char_pattern: str) -> Column:
        separators = F.split(mention, char_pattern, -1)
        return F.array_join(
            F.zip_with(
                separators,
                _split_chars(surrogate),
                lambda sep, char: F.concat_ws("", sep, char),
            ),
            "",
        )

    cased_chars = F.zip_with(_split_chars(surrogate), _split_chars(mention), match_case)
    kind = F.col("kind")
    return (
        F.when(kind.isin(personal_data.NUMERIC_KINDS), with_separators(r"\d"))
        .when(kind == "iban", F.upper(with_separators(r"\w")))
        .when(kind != "name", F.array_join(cased_chars, ""))
        .when(mention == F.upper(mention), F.upper(surrogate))
        .otherwise(F.initcap(surrogate))
    )


def _letter_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0].title()


@cache
def _letters_by_script() -> dict[str, str]:
    """Return the first 24 lowercase or caseless Unicode letters of each script, using accented letters for Latin."""
    letters: dict[str, str] = {}
    for letter in map(
        chr,
        [
            *range(0xE0, 0x100),
            *range(0x3B1, 0x620),
            *range(0x627, 0x1100),
            *range(0x1200, 0x3100),
        ],
    ):
        if (
            unicodedata.category(letter) in ("Ll", "Lo")
            and letter.upper().lower() == letter
        ):
            letters[_letter_script(letter)] = (
                letters.get(_letter_script(letter), "") + letter
            )[:24]
    # Hangul syllables come in blocks of 28 that differ by final consonant; use the ones with no final consonant.
    return letters | {
        "Hangul": "".join(map(chr, range(0xAC00, 0xD7A4, 28))),
        "Arabic": letters["Arabic"][:20],
    }


def _seeded_int(place: Column, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64("seed", place), F.lit(upper_bound)).cast("int")


def _pick_char(alphabet: Column, place: Column) -> Column:
    return F.substring(alphabet, _seeded_int(place, F.length(alphabet)) + 1, 1)


def _letters_or_entity_letters(column_name: str) -> Column:
    return F.coalesce(column_name, F.regexp_replace("entity", r"\P{L}", ""))


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _randomize_chars(template: Column) -> Column:
    """Replace each letter, digit and symbol with one of the same class. Hexadecimal values stay hexadecimal."""
    is_hexadecimal = F.left(F.col("entity"), F.lit(64)).rlike("^[0-9a-f:-]+$")

    def select_alphabet(char: Column) -> Column:
        alphabet = F.when(char.between("a", "f") & is_hexadecimal, "abcdef")
        for pattern, letters in ALPHABETS.items():
            alphabet = alphabet.when(char.rlike(pattern), letters)
        return alphabet.when(
            char.rlike(r"\p{L}"), _letters_or_entity_letters("letters")
        ).otherwise(char)

    return F.array_join(
        F.transform(F.transform(_split_chars(template), select_alphabet), _pick_char),
        "",
    )


def _generate_name(attempt: int, extra_length: int) -> Column:
    """Try listed names of the same script and gender first, then fall back to increasingly long synthetic names."""
    is_syllabic = F.col("script").isin("Han", "Hangul")
    length = F.when(is_syllabic, F.length("entity") + extra_length).otherwise(
        4 + attempt // 4 * 2
    )

    def pick_letter(place: Column) -> Column:
        alphabet = F.when(place == 0, _letters_or_entity_letters("opening")).when(
            place % 2 == 1, _letters_or_entity_letters("vowels")
        )
        return _pick_char(
            alphabet.otherwise(_letters_or_entity_letters("consonants")), place
        )

    synthetic_name = F.concat(
        F.array_join(F.transform(F.sequence(F.lit(0), length - 1), pick_letter), ""),
        "ending",
    )
    listed_name = F.when(
        F.size("stand_ins") > 0,
        F.get("stand_ins", _seeded_int(F.lit(0), F.size("stand_ins"))),
    )
    return (
        F.coalesce(listed_name, synthetic_name)
        if attempt < _NAME_LIST_DRAWS
        else synthetic_name
    )


def _generate_ipv4(address: Column, keeps_widths: bool) -> Column:
    def randomize_octet(octet: Column, place: Column) -> Column:
        if not keeps_widths:
            return _seeded_int(place, 256)
        width_index = F.length(octet) - 1
        return F.lit([1, 10, 100])[width_index] + _seeded_int(
            place, F.lit([9, 90, 155])[width_index]
        )

    return F.array_join(
        F.transform(F.split(address, "[.]"), randomize_octet).cast("array<string>"), "."
    )


def _with_luhn_check_digit(number: Column, original: Column) -> Column:
    """Set a card number's last digit so that it passes the Luhn check if and only if the original does."""
    payload = F.left(number, F.length(number) - 1)
    check_digit = F.pmod(
        _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _with_iban_check_digits(iban: Column, original: Column) -> Column:
    """Set an IBAN's check digits (characters 3 and 4) so that it is valid if and only if the original is."""
    check_digits = (
        F.pmod(
            _iban_mod97(original) - _iban_mod97(F.overlay(iban, F.lit("00"), 3)) - 2, 97
        )
        + 2
    )
    return F.overlay(iban, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _iban_mod97(iban: Column) -> Column:
    """Compute the ISO 13616 checksum, which is 1 for a valid IBAN.

    Moves the first four characters to the end, maps letters to 10-35 and takes the result modulo 97.
    """
    rotated_chars = _split_chars(
        F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    )
    values = F.transform(rotated_chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _luhn_sum(digits: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return F.aggregate(
        F.transform(_split_chars(F.reverse(digits)), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
