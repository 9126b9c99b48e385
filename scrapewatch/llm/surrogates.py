"""Personal data replaced by keyed surrogates of the same type and format.

Each replacement is a keyed one-to-one mapping within a format: the same entity gets the
same surrogate in every document, and two entities never get the same one. Names keep
gender and script, card numbers their check digit's validity, addresses their shape.
Where a text names somebody, the surname or given name alone is replaced there as well.
Surrogates that would fall into another format, where they could collide, are moved on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): "Alice Anna Barbara Carmen Claire Elena Emma Hannah Isabel Julia Laura Lucia Maria Marie Olivia Sarah Sofia Sophie".split(),
    ("latin", "male"): "Antonio Carlos Daniel David Diego Felix Hans Jacques James John Jorge Lukas Michael Paul Peter Pierre Robert Thomas".split(),
    ("cyrillic", "female"): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("cyrillic", "male"): "Александр Алексей Борис Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γιώργος Δημήτρης Κώστας Νίκος".split(),
}
#: Letters that replace each other: vowels and consonants of each script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоу", "бвгдзклмнпрст", "αεηιοω", "βγδθκλμνπρστ")

_NAMES = {name: names for names in GIVEN_NAMES.values() for name in names}
_SURNAME = r"[A-ZА-ЯΑ-Ω][a-zß-öø-ÿа-яά-ώ]+"
_TITLE = r"(?:(?:Mrs?|Ms|Dr|Prof|Sra?|Mme)\.?|Herrn?|Frau|Monsieur|Madame|Señora?) "
#: Words after which a name stands, whatever it is.
_CUES = ("name is ", "named ", "signed by ", "regards, ", "contact ", "patient ", "customer ", "employee ")
_CUE = "(?:" + "|".join(f"(?<={cue})" for cue in _CUES) + ")"
_SECRET_WORD = r"(?i:password|passwd|passphrase|secret|token|api[_-]?key)"
_HEX = "[0-9A-Fa-f]{1,4}"
#: A later mention; before another capital letter the word belongs to something else, as in Black Friday.
_PART = re.compile(rf"(?<!\w){_SURNAME}(?!\w)(?! [A-ZА-ЯΑ-Ω])")
_ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<aws_key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    # After a mere colon or space only values with a digit are secrets; others may be prose.
    r"|" + _SECRET_WORD + r"(?:=[\"']?|[\"']? ?[:=] ?[\"']|[\"']? ?[:=] ?(?=[^\s\"']*\d))(?P<secret>(?=[^\s\"']{8})[0-9A-Za-z][\w+/.~!@#$%^&*-]*[0-9A-Za-z])"
    r"|(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))"
    rf"|(?P<ipv6>(?<![\w:])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:]))"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d))"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\w)"
    r"|(?<![\w.+-])(?:\(\d{2,5}\) ?\d{3,4}[ .-]?\d{3,5}|(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3} \d{3} )\d{4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{5,8})(?!\w|[.-]\d))"
    r"|(?P<card>(?<!\w)\d{4}(?:[ -]?\d{4}){3}(?!\w))"
    r"|(?P<name>\b(?:" + "|".join(sorted(_NAMES)) + r") " + _SURNAME + r"(?!\w)|\b" + _TITLE + _SURNAME + "(?: " + _SURNAME + r")?(?!\w)"
    r"|" + _CUE + _SURNAME + " " + _SURNAME + r"(?!\w))"
)
#: A text without any of these holds no entity.
_HINT = re.compile(r"[@\d]|AKIA|ASIA|" + _SECRET_WORD + r"|\b" + _TITLE + "|" + "|".join([*_CUES, *sorted(_NAMES)]))


class Surrogates:
    """Keyed replacements; ``key`` must be kept secret."""

    def __init__(self, key: bytes):
        self._key = key
        self._known: dict[tuple[str, str], str] = {}

    def _number(self, *context: object) -> int:
        return int.from_bytes(hashlib.blake2b(repr(context).encode(), key=self._key, digest_size=8).digest(), "big")

    def _shift(self, text: str, kind: str, letters: tuple[str, ...]) -> str:
        """Move each letter and digit within its alphabet by a number that depends on all before it.

        Whoever has the key can undo it from the left, so it is one to one. The first
        character always moves, so no entity stays as it is.
        """
        out, moved = [], False
        for at, c in enumerate(text):
            low = c.lower()
            alphabet = next((a for a in letters if low in a), None)
            if alphabet is None:
                out.append(c)
                continue
            number = self._number(kind, len(text), text[:at])
            step = number % len(alphabet) if moved else 1 + number % (len(alphabet) - 1)
            moved = True
            new = alphabet[(alphabet.index(low) + step) % len(alphabet)]
            out.append(new.upper() if c != low else new)
        return "".join(out)

    def of(self, kind: str, text: str) -> str:
        """The surrogate of an entity of a kind."""
        if (kind, text) not in self._known:
            if len(self._known) > 100_000:
                self._known.clear()
            self._known[kind, text] = getattr(self, f"_{kind}")(text)
        return self._known[kind, text]

    def _email(self, text: str) -> str:
        local, _, domain = text.partition("@")
        return f"{self._shift(local, f'email@{domain}', ('0123456789', 'abcdefghijklmnopqrstuvwxyz'))}@{domain}"

    def _aws_key(self, text: str) -> str:
        return text[:4] + self._shift(text[4:], "aws", ("0123456789", "abcdefghijklmnopqrstuvwxyz"))

    def _secret(self, text: str) -> str:
        if _is_hex(text):
            return self._shift(text, "hex", ("0123456789", "abcdef"))
        return self._shift_outside(text, "secret", ("0123456789", "abcdefghijklmnopqrstuvwxyz"), _is_hex)

    def _shift_outside(self, text: str, kind: str, letters: tuple[str, ...], reserved: Callable[[str], bool]) -> str:
        """Like ``_shift``, but never a text that has surrogates of its own kind.

        Shifting on until the result is free is one to one among the free texts.
        """
        new = self._shift(text, kind, letters)
        while reserved(new):
            new = self._shift(new, kind, letters)
        return new

    def _iban(self, text: str) -> str:
        """Country and spaces stay, and so does the validity of the check digits."""
        plain = text.replace(" ", "")
        body = self._shift(plain[4:], f"iban{plain[:2]}", ("0123456789", "abcdefghijklmnopqrstuvwxyz"))
        new = iter(f"{plain[:2]}{98 - _iban_remainder(plain[:2] + '00' + body):02}{body}")
        return "".join(c if c == " " else next(new) for c in text)

    def _ssn(self, text: str) -> str:
        return self._shift_outside(text, "ssn", ("0123456789",), lambda t: not re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", t))

    def _ipv6(self, text: str) -> str:
        return self._shift(text, "ipv6", ("0123456789", "abcdef"))

    def _ip(self, text: str) -> str:
        out = []
        for at, part in enumerate(text.split(".")):
            low, size = {1: (0, 10), 2: (10, 90), 3: (100, 156)}[len(part)]
            number = self._number("ip", text.split(".")[:at])
            out.append(str(low + (int(part) - low + (number % size if at else 1 + number % (size - 1))) % size))
        return ".".join(out)

    def _phone(self, text: str) -> str:
        code = re.match(r"\+\d{1,3}(?=[ (-])|\+\d|", text)[0]
        return code + self._shift(text[len(code) :], f"phone{code}", ("0123456789",))

    def _card(self, text: str) -> str:
        digits = [int(c) for c in text if c.isdigit()]
        body = self._shift("".join(map(str, digits[:-1])), "card", ("0123456789",))
        last = (digits[-1] - _check_digit(digits[:-1]) + _check_digit([int(c) for c in body])) % 10
        new = iter(body + str(last))
        return "".join(next(new) if c.isdigit() else c for c in text)

    def _name(self, text: str) -> str:
        title, parts = self.name_parts(text)
        return title + " ".join(parts.values())

    def name_parts(self, text: str) -> tuple[str, dict[str, str]]:
        """The title of a name, which stays, and the surrogate of each of its words."""
        title = found[0] if (found := re.match(_TITLE, text)) else ""
        *given, surname = text[len(title) :].split(" ")
        return title, {g: self._given(g) for g in given} | {surname: self._shift(surname, "surname", LETTERS)}

    def _given(self, given: str) -> str:
        if given not in _NAMES:
            return self._shift_outside(given, "given", LETTERS, _NAMES.__contains__)
        names = _NAMES[given]
        return names[(names.index(given) + 1 + self._number("given", names[0]) % (len(names) - 1)) % len(names)]

    def replace(self, text: str) -> tuple[str, list[str]]:
        """The text with surrogates, and the kinds replaced in their order."""
        entities = [m for m in _ENTITY.finditer(text) if not m["iban"] or _iban_remainder(m["iban"].replace(" ", "")) == 1]
        parts = {k: v for m in entities if m["name"] for k, v in self.name_parts(m[0])[1].items()}
        out, kinds, at = [], [], 0

        def mention(m: re.Match) -> str:
            word, end = (m[0], "") if m[0] in parts or not m[0].endswith("s") else (m[0][:-1], "s")
            if word not in parts:
                return m[0]
            kinds.append("name")
            return parts[word] + end

        for m in [*entities, None]:
            kind = next(k for k, v in m.groupdict().items() if v is not None) if m else 0
            between = text[at : m.start(kind) if m else len(text)]
            out.append(_PART.sub(mention, between) if parts else between)
            if m:
                kinds.append(kind)
                out.append(self.of(kind, m[kind]))
                at = m.end(kind)
        return "".join(out), kinds


def _is_hex(text: str) -> bool:
    return re.fullmatch("[0-9a-f]+", text) is not None


def _iban_remainder(plain: str) -> int:
    """1 for a valid account number: letters count from 10 on, the first four characters go last."""
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _check_digit(digits: list[int]) -> int:
    """The last digit that makes a card number valid."""
    doubled = [2 * d - 9 * (d > 4) if k % 2 == 0 else d for k, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with surrogates, and the kinds replaced, for every document.

    A null text stays null, other texts keep every character outside the entities;
    repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for batch in batches:
            texts, kinds = [], []
            for text in batch.column(1).to_pylist():
                found: list[str] = []
                if text and _HINT.search(text):
                    text, found = surrogates.replace(text)
                texts.append(text)
                kinds.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))], ["doc_id", "text", "replaced"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, replaced array<string>")
