"""Synthetic training data for the default tagger, for users who have no annotated text.

All names, streets, numbers and filler text are randomly generated, so a tagger learns context, word
shape and label consistency instead of memorising specific names.
"""

import random
import re
import string
from collections.abc import Iterator

from moorline.llm.pii_patterns import Span

# Context templates for each entity type, in English, German, French and Spanish.
_PII_TEMPLATES = {
    "name": """Mr. {}|Mrs. {}|Ms. {}|Mr {}|Mrs {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}
        |Name: {}|signed by {}|written by {}|please contact {}|Regards, {}|Sincerely, {}|{} said
        |Herr {}|Frau {}|ich heiße {}|mein Name ist {}|Monsieur {}|Madame {}|Mme {}
        |je m'appelle {}|Sr. {}|Sra. {}|Señor {}|Señora {}|me llamo {}""",
    "address": "lives at {}|Address: {}|ship to {}|wohnt in der {}|Anschrift: {}|vive en {}|{}|{}",
    "id": """passport {}|passport number {}|social security number {}|SSN: {}|SSN {}|SSN is {}
        |account number {}|IBAN {}|IBAN: {}|licence number {}|Ausweisnummer {}|passeport {}
        |pasaporte {}|DNI {}""",
}
# Name templates that indicate a name even when the value is lower case.
_UNAMBIGUOUS_TEMPLATES = """Mr. {}|Mrs. {}|Dr. {}|Prof. {}|my name is {}|ich heiße {}|mein Name ist {}
    |je m'appelle {}|Sra. {}|me llamo {}"""
# Name templates in which a lower-case value is an ordinary word, not a name.
_AMBIGUOUS_TEMPLATES = """Dear {},|signed by {}|written by {}|please contact {}|{} said|Herr {}|Frau {}
    |Monsieur {}|Madame {}|Señor {}|Señora {}|Regards, {}|Sincerely, {}"""
# Hard negatives: these resemble an unambiguous template but are followed by an ordinary word.
_HARD_NEGATIVE_TEMPLATES = """the name is {}|a name is {}|its name is {}|if name is {}|der Name ist {}
    |my name is not {}"""
# Context templates for capitalised words and numbers that are not PII.
_NON_PII_TEMPLATES = {
    "name": """in {}|the {}|from {}|to {}|of {}|at {}|by {}|is {}|de {}|near {}|Title: {}|{} Ltd
        |{}|{}""",
    "id": "order {}|ISBN {}|version {}|model {}|in {}|page {}|Total: {}|part number {}|{}|{}",
}
_STREET_TEMPLATES = """{n} {w} Street|{n} {w} Road|{n} {w} Avenue|{n} {w} Lane|{n} {w} Drive|{n} Rue {w}
    |{w} Straße {n}|{w} Weg {n}|Calle {w} {n}|Avenida {w} {n}"""
# "A" is a placeholder for an upper-case letter and "0" for a digit.
_PII_NUMBER_FORMATS = (
    "000-00-0000",
    "A00000000",
    "000000000",
    "00000000A",
    "AA00000000000000000000",
)
_NON_PII_NUMBER_FORMATS = (
    "0",
    "00",
    "000",
    "0000",
    "A0",
    "0000-00-00",
    "00.00",
    "0.000",
)
_SENTENCE_ENDS = (". ", ". ", ". ", ".\n", "! ", ", ", ", ", ": ", " | ", " * ")
_FILLERS = "the of in is by to at de en der ist number - ( /".split()
_CASELESS_LETTERS = "אבגדהוזחטיכלמנסעפצקרשת"


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic texts with their entity spans.

    Each person is introduced once with a context cue, and may be mentioned again without one.
    """
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        text, spans = "", []
        for template, kind, value in generator.mentions():
            prefix, suffix = generator.sentence(template).split("{}")
            start = len(text) + len(prefix)
            spans += [Span(kind, start, start + len(value))] if kind else []
            text += prefix + value + suffix
        yield text, spans


class _ExampleGenerator(random.Random):
    def one_of(self, options: str) -> str:
        return self.choice(options.split("|")).strip()

    def word(self, letters: str = string.ascii_lowercase) -> str:
        return "".join(self.choices(letters, k=self.randint(6, 9)))

    def caseless(self, max_words: int) -> str:
        return " ".join(
            self.word(_CASELESS_LETTERS) for _ in range(self.randint(1, max_words))
        )

    def name(self) -> str:
        return " ".join(
            self.word().title() for _ in range(self.choice((1, 2, 2, 2, 3)))
        )

    def address(self) -> str:
        return self.one_of(_STREET_TEMPLATES).format(
            n=self.randint(1, 999), w=self.word().title()
        )

    def number(self, formats: tuple[str, ...]) -> str:
        charsets = {"A": string.ascii_uppercase, "0": string.digits}
        return re.sub(
            "[A0]", lambda match: self.choice(charsets[match[0]]), self.choice(formats)
        )

    def sentence(self, template: str) -> str:
        before, after = (
            [self.filler() for _ in range(self.randint(0, 2))] for _ in range(2)
        )
        text = " ".join([*before, template, *after]).rstrip(",")
        return text[0].upper() + text[1:] + self.choice(_SENTENCE_ENDS)

    def filler(self) -> str:
        return self.word() if self.random() < 0.6 else self.choice(_FILLERS)

    def mentions(self) -> list[tuple[str, str | None, str]]:
        """Return ``(template, kind, value)`` tuples for one text; ``kind`` is None for non-PII.

        Non-PII words repeat more often than names, so repetition alone is not a signal of PII.
        """
        mentions = []
        for kind, templates, max_repeats in [
            ("name", _PII_TEMPLATES, 1),
            (None, _NON_PII_TEMPLATES, 7),
        ] * 2:
            name = self.name()
            mentions.append((self.one_of(templates["name"]), kind, name))
            first_name = name.split()[0]
            last_name = name.split()[-1]
            variants = (
                name,
                last_name,
                last_name,
                last_name.upper(),
                last_name.lower(),
                f"{last_name}'s",
                first_name,
            )
            repeats = self.choices(variants, k=self.randint(0, max_repeats))
            mentions += [("{}", kind, variant) for variant in repeats]
        if self.random() < 0.5:
            name = self.word()
            mentions.append((self.one_of(_UNAMBIGUOUS_TEMPLATES), "name", name))
            mentions += [("{}", "name", name)] * self.randint(0, 1)
        if self.random() < 0.5:
            name = self.caseless(2)
            mentions.append((self.one_of(_PII_TEMPLATES["name"]), "name", name))
            mentions += [("{}", "name", name)] * self.randint(0, 1)
        mentions += [
            (self.one_of(_AMBIGUOUS_TEMPLATES), None, self.word()),
            ("{}", None, self.caseless(6)),
        ]
        mentions.append((self.one_of(_HARD_NEGATIVE_TEMPLATES), None, self.word()))
        word = self.word()
        mentions.append((self.choice((word, self.word())).title() + ". {}", None, word))
        mentions.append((self.filler() + ". {}", None, self.word()))
        if self.random() < 0.5:
            mentions.append(
                (self.one_of(_PII_TEMPLATES["address"]), "address", self.address())
            )
        if self.random() < 0.5:
            number = self.number(_PII_NUMBER_FORMATS)
            mentions.append((self.one_of(_PII_TEMPLATES["id"]), "id", number))
            mentions += [("{}", "id", number)] * self.randint(0, 1)
        number = self.number(_PII_NUMBER_FORMATS + _NON_PII_NUMBER_FORMATS)
        mentions += [
            (self.one_of(_NON_PII_TEMPLATES["id"]), None, number)
            for _ in range(self.randint(1, 3))
        ]
        mentions.append(("{}", None, self.number(_PII_NUMBER_FORMATS)))
        headline = self.choice(
            (self.name(), self.name().upper(), self.word()[0].upper())
        )
        mentions += [("{}", None, headline)] * self.randint(1, 2)
        mentions.append(
            ("{}", None, f"{self.number(_NON_PII_NUMBER_FORMATS)} {self.name()}")
        )
        self.shuffle(mentions)
        return mentions
