"""Generate synthetic training data for the PII tagger when no hand-labelled examples exist.

Synthetic names and numbers are injected into real texts, once after a context prefix and then again
without one. Similar values that never have a prefix are injected as negative examples. Only the
skip edges can distinguish the two kinds of unprefixed mention, so the tagger must learn to use them.
"""

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

from gridfall.llm.personal_patterns import pattern_spans
from gridfall.llm.spans import Span

# Prefixes that indicate each PII type, in English, German, French and Spanish.
CONTEXT_PREFIXES = {
    "name": (
        *(
            "Mr",
            "Mr.",
            "Mrs",
            "Mrs.",
            "Ms",
            "Ms.",
            "Dr",
            "Dr.",
            "Prof.",
            "Name:",
            "my name is",
        ),
        *(
            "signed by",
            "written by",
            "contact",
            "patient",
            "Frau",
            "Herrn",
            "ich heiße",
        ),
        *("Monsieur", "Madame", "je m'appelle", "Sr.", "Sra.", "me llamo"),
    ),
    "phone": (
        "phone",
        "phone:",
        "call",
        "call me at",
        "Tel.",
        "mobile",
        "fax",
        "Telefon",
        "teléfono",
    ),
    "card": ("card", "card number", "Visa", "Karte", "carte", "tarjeta"),
}
# Number templates, where # is a digit. The first formats of each type need no context prefix.
PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0### #######",
    "##########",
)
CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")
NON_PII_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#######",
        "##########",
        "#############",
        "#.#",
        "##.##",
    ),
    *(
        "#.#.#",
        "####-##-##",
        "##.##.####",
        "##:##",
        "#,###",
        "(####)",
        "####-####",
        "#### ####",
    ),
    *("3##.4##.#.##", "v#.#", "A#", "##-##", "(###)"),
)


class SyntheticPhrase(NamedTuple):
    """A context prefix (`lead`) and value to inject. `kind` is None for non-PII values."""

    lead: str
    value: str
    kind: str | None


def inject_synthetic_pii(text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic phrases between words and return the new text with all its PII spans."""
    rng = random.Random(seed)
    phrases = [*_generate_people(rng), *_generate_numbers(rng)]
    # Augment with title and upper case so the model does not rely on capitalization alone.
    text = rng.choices((text, text.title(), text.upper()), (18, 1, 1))[0]
    boundaries = [0, *(match.end() for match in re.finditer(r"[^\d)]\s", text))]
    insertions = sorted(
        (rng.choice(boundaries), phrase_idx) for phrase_idx in range(len(phrases))
    )

    result, spans, cursor = "", [], 0
    for offset, phrase_idx in insertions:
        prefix, value, kind = phrases[phrase_idx]
        result += (text[cursor:offset] or "\n") + (prefix and f"{prefix} ")
        if kind:
            spans.append(Span(kind, len(result), len(result) + len(value)))
        result = f"{result}{value}{rng.choice((' ', ' ', ', ', '. '))}"
        cursor = offset
    result += text[cursor:]
    return result, [*pattern_spans(result), *spans]


def _generate_people(rng: random.Random) -> Iterator[SyntheticPhrase]:
    for _ in range(2):
        names = [_random_word(rng) for _ in range(rng.choice((1, 2, 2, 2, 3)))]
        yield SyntheticPhrase(
            rng.choice(CONTEXT_PREFIXES["name"]), " ".join(names), "name"
        )
        yield from _generate_repeat_mentions(rng, names, "name")
        if rng.random() < 0.3:
            yield SyntheticPhrase("", _random_email(rng, rng.choice(names)), "email")
    for _ in range(4):
        words = [
            _random_word(rng) for _ in range(rng.choice((1, 1, 1, 2, 2, 2, 3, 3, 9)))
        ]
        yield SyntheticPhrase(
            "", " ".join(words * rng.choice((1, 1, 1, 1, 1, 4))), None
        )
        yield from _generate_repeat_mentions(rng, words, None)
        if rng.random() < 0.15:
            yield SyntheticPhrase("", _random_email(rng, rng.choice(words)), "email")


def _generate_repeat_mentions(
    rng: random.Random, words: list[str], kind: str | None
) -> Iterator[SyntheticPhrase]:
    for _ in range(rng.randint(0, 3)):
        word = rng.choice(words)
        yield SyntheticPhrase(
            "",
            rng.choice((" ".join(words), word, word, f"{word}'s", word.upper())),
            kind,
        )


def _generate_numbers(rng: random.Random) -> Iterator[SyntheticPhrase]:
    phone = _fill_random_digits(rng, rng.choice(PHONE_FORMATS))
    card = _fill_random_digits(rng, rng.choice(CARD_FORMATS))
    yield SyntheticPhrase(rng.choice(CONTEXT_PREFIXES["phone"]), phone, "phone")
    yield from [SyntheticPhrase("", phone, "phone")] * rng.randint(0, 2)
    yield SyntheticPhrase(
        rng.choice((*CONTEXT_PREFIXES["card"], "", "", "")), card, "card"
    )
    yield rng.choice(
        (
            SyntheticPhrase(
                "", _fill_random_digits(rng, rng.choice(PHONE_FORMATS[:2])), "phone"
            ),
            SyntheticPhrase(
                "", _fill_random_digits(rng, f"+# {rng.choice(PHONE_FORMATS)}"), "phone"
            ),
            SyntheticPhrase("", card[-4:], "card"),
            SyntheticPhrase(
                "", ".".join(str(rng.randrange(256)) for _ in range(4)), "ip"
            ),
        )
    )
    for _ in range(4):
        number = _fill_random_digits(rng, rng.choice(NON_PII_FORMATS))
        yield from [SyntheticPhrase("", number, None)] * rng.choice((1, 1, 2))
    random_bits = rng.getrandbits(rng.choice((32, 64, 160)))
    yield SyntheticPhrase("", format(random_bits, rng.choice("xX")), None)


def _random_word(rng: random.Random) -> str:
    syllable_range = range(rng.randint(2, 4))
    syllables = (
        rng.choice("bcdfghjklmnprstvwz") + rng.choice("aeiouéö") for _ in syllable_range
    )
    return "".join(syllables).capitalize()


def _random_email(rng: random.Random, username: str) -> str:
    return (
        f"{username}{rng.choice(('', '.7', '_x'))}@{_random_word(rng)}.example".lower()
    )


def _fill_random_digits(rng: random.Random, template: str) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)
