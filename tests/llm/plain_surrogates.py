"""Synthetic texts with labelled PII, and a reference implementation of surrogate replacement."""

from __future__ import annotations

import hashlib
import hmac
import random
import re
from itertools import count
from typing import NamedTuple

import xxhash

from seatwright.llm.inventing import ALPHABETS, NAME_ENDINGS, SYLLABLE_LETTERS
from seatwright.llm.name_lists import FEMININE, GIVEN_NAMES, MASCULINE
from tests.llm.corpora import generate_text


class PiiEntity(NamedTuple):
    kind: str
    written: str
    script: str = "Latin"
    given: bool = False
    gender: int = 0

    @property
    def entity(self) -> tuple[str, str]:
        return self.kind, (
            re.sub(r"\D", "", self.written)
            if self.kind == "national_id"
            else self.written.lower()
        )


def generate_pii_texts(seed: int, num_texts: int) -> list[list[str | PiiEntity]]:
    """Generate texts as lists of plain strings and PII entities. Entities recur across texts."""
    rng, used_words = random.Random(seed), set()

    def make_unique_word(script: str) -> str:
        consonants, vowels = SYLLABLE_LETTERS[script]
        while (
            word := "".join(
                rng.choice(letters) for letters in [consonants, vowels] * 4
            ).title()
        ) in used_words:
            pass
        used_words.add(word)
        return word

    def make_person() -> list[str | PiiEntity]:
        script, (title, gender) = rng.choice(["Latin", "Cyrillic"]), rng.choice(
            [("Ms. ", 1), ("Mr ", -1)]
        )
        given_names = [
            PiiEntity("name", make_unique_word(script), script, True, gender)
            for _ in range(rng.randint(1, 5))
        ]
        surname = PiiEntity("name", make_unique_word(script), script, False, gender)
        full_name = [
            title,
            *(piece for name in given_names for piece in (name, " ")),
            rng.choice(["", "van der "]),
            surname,
        ]
        return [*full_name, " or ", surname._replace(written=surname.written.upper())]

    def make_identifiers() -> list[str | PiiEntity]:
        ssn = f"{rng.randrange(10**9):09}"
        return [
            PiiEntity(
                "email", f"{make_unique_word('Latin')}.{rng.randrange(99)}@mail.org"
            ),
            " password=",
            PiiEntity("secret", f"{make_unique_word('Latin')}!{rng.randrange(999)}#x"),
            ", ",
            PiiEntity("national_id", f"{ssn[:3]}-{ssn[3:5]}-{ssn[5:]}"),
            " ssn: ",
            PiiEntity("national_id", ssn),
        ]

    snippets = [
        rng.choice([make_person, make_person, make_identifiers])()
        for _ in range(num_texts)
    ]
    return [
        [
            piece
            for snippet in rng.sample(snippets, rng.randint(0, 3))
            for piece in (*snippet, f"; {generate_text(seed, 9)}. The end ")
        ]
        for _ in range(num_texts)
    ]


def reference_replace_pii(texts: list[list[str | PiiEntity]], secret: str) -> list[str]:
    pending = {
        piece.entity: piece
        for text in texts
        for piece in text
        if isinstance(piece, PiiEntity)
    }
    reserved, surrogates = set(pending), {}
    for attempt in count():
        if not pending:
            return [
                "".join(_render_piece(piece, surrogates) for piece in text)
                for text in texts
            ]
        key = hmac.new(
            secret.encode(), f"draw {attempt}".encode(), "sha256"
        ).hexdigest()
        for entity, piece in sorted(pending.items()):
            surrogate = _generate_surrogate(
                piece,
                hashlib.sha256("\0".join([key, *entity]).encode()).hexdigest(),
                attempt,
            )
            if (piece.kind, surrogate) not in reserved:
                reserved.add((piece.kind, surrogate))
                surrogates[entity] = surrogate
                del pending[entity]


def _generate_surrogate(piece: PiiEntity, seed: str, attempt: int) -> str:
    def choose_by_hash(choices, position):
        digest = xxhash.xxh64_digest(
            position.to_bytes(4, "little"), xxhash.xxh64_intdigest(seed.encode(), 42)
        )
        return choices[int.from_bytes(digest, signed=True) % len(choices)]

    kind, value = piece.entity
    if kind != "name":
        body = value.removesuffix(".org")
        alphabets = [
            next(
                (
                    chars
                    for pattern, chars in ALPHABETS.items()
                    if re.match(_to_python_regex(pattern), c)
                ),
                c,
            )
            for c in body
        ]
        return "".join(map(choose_by_hash, alphabets, count())) + value[len(body) :]
    if piece.given and attempt < 3:
        initial_pattern = "[A-Z]" if piece.script == "Latin" else "[А-Я]"
        return choose_by_hash(
            sorted(
                name.lower()
                for name in GIVEN_NAMES[piece.gender]
                if re.match(initial_pattern, name)
            ),
            0,
        )
    suffix = NAME_ENDINGS[piece.script, piece.given][
        [FEMININE, MASCULINE].index(piece.gender)
    ]
    return (
        "".join(
            map(
                choose_by_hash,
                SYLLABLE_LETTERS[piece.script] * (2 + attempt // 4),
                count(),
            )
        )
        + suffix
    )


def _to_python_regex(pattern: str) -> str:
    return pattern.replace(r"\p{N}", r"\d")


def _render_piece(piece: str | PiiEntity, surrogates: dict) -> str:
    if isinstance(piece, str):
        return piece
    surrogate = surrogates[piece.entity]
    if piece.kind == "name":
        return surrogate.upper() if piece.written.isupper() else surrogate.title()
    surrogate_chars = iter(surrogate)
    if piece.kind == "national_id":
        return re.sub(r"\d", lambda _: next(surrogate_chars), piece.written)
    return "".join(
        next(surrogate_chars).upper() if char.isupper() else next(surrogate_chars)
        for char in piece.written
    )
