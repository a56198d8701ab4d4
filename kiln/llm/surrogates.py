"""Surrogates for personal data: replacements that keep type, format, script and gender.

A keyed permutation turns each detected value into another of the same shape, so the same
value gets the same surrogate in every document, however it is spaced, and different
values get different ones. Whoever has the key can undo that, so it is a secret of the
caller; without one a new random key is drawn for each run and kept nowhere.

The rule holds for family names too, however many there are: vowels become vowels and
consonants consonants. Given names draw from lists by script and gender. A name found once
in a text is replaced wherever it stands in that text, so mentions still fit together.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, MapType, StringType

from kiln.tables import read_table

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

# Common given names by script and gender.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Abigail Adriana Agnes Alexandra Alice Alicia Alina Amanda Amy Amélie Ana Andrea Angela Angelika Anita Anja "
        "Ann Anna Anne Annette Antonia Ashley Astrid Aurélie Barbara Beatrice Beatriz Birgit Brenda Brigitte "
        "Camille Carla Carmen Carol Carolina Caroline Catherine Charlotte Chloé Christina Christine Claire Clara "
        "Claudia Cristina Cynthia Cécile Céline Daniela Deborah Denise Diana Dolores Donna Doris Dorothy Edith "
        "Elena Elisabeth Elizabeth Emily Emma Erika Esther Eva Evelyn Fatima Florence Frances Franziska Françoise "
        "Gabriela Gabriele Gisela Gloria Hannah Heather Heike Helen Helena Helga Hélène Ingrid Inés Irene Isabel "
        "Isabelle Jacqueline Jana Jane Janet Janice Jennifer Jessica Joan Johanna Josefa Joyce Judith Judy Julia "
        "Julie Karen Karin Katharina Katherine Kathleen Kelly Kerstin Kimberly Laura Lauren Lea Lena Linda Lisa "
        "Louise Lucia Lucie Lucía Léa Madison Manon Margaret Margarita Maria Marie Marina Marion Marta Martha "
        "Martina Martine Mary María Megan Melanie Melissa Michelle Monika Monique Mónica Nadine Nancy Natalia "
        "Nathalie Nicole Nina Nora Olivia Pamela Patricia Paula Petra Pilar Rachel Raquel Rebecca Renate Rosa "
        "Rosario Ruth Sabine Samantha Sandra Sara Sarah Sharon Silke Silvia Simone Sofia Sofía Sonia Sophia Sophie "
        "Stefanie Stephanie Susan Susanne Sylvie Teresa Theresa Tina Ulrike Ursula Ute Valérie Vanessa Veronica "
        "Verónica Victoria Virginie Yolanda Yvonne Zoé Élodie "
        "Aisha Akua Ama Amina Ananya Anjali Ayşe Chioma Deepika Divya Elif Emine Fatou Hanako Jing Kavita Khadija Lakshmi Layla "
        "Li Ling Mei Ngozi Ngoc Noor Pooja Priya Sakura Shreya Siti Sunita Thandiwe Xiu Yan Yoko Yuki Zainab Zeynep").split(),
    ("latin", "m"): (
        "Aaron Adam Adrian Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred Andreas "
        "Andrew Andrés Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon Brian Bruno Carl Carlos "
        "Charles Christian Christoph Christophe Christopher Claude Clemens Craig César Daniel David Dennis Diego "
        "Dieter Dirk Donald Douglas Eduardo Edward Emmanuel Enrique Eric Ernst Eugene Felipe Felix Fernando Florian "
        "Francisco Frank Franz François Fred Friedrich Frédéric Gabriel Gary Georg George Gerald Gerhard Gilles "
        "Gregory Guillaume Gustavo Gérard Günter Hans Harald Harold Heinrich Heinz Helmut Henri Henry Holger Hugo "
        "Ignacio Jacob Jacques Jaime James Jan Jason Javier Jean Jeffrey Jens Jeremy Jesús Joachim Joaquín Joe "
        "Johannes John Jonathan Jorge Joseph Joshua José Juan Julien Justin Jérôme Jürgen Karl Keith Kenneth Kevin "
        "Klaus Kyle Larry Lars Laurent Lawrence Louis Luc Luca Luis Lukas Manfred Manuel Marc Marcel Marco Marcus "
        "Mario Markus Martin Mathieu Matthew Matthias Maurice Max Maximilian Michael Michel Miguel Mohamed Mohammed "
        "Muhammad Nathan Nicholas Nicolas Noah Oliver Olivier Oscar Pablo Pascal Patrick Paul Pedro Peter Philip "
        "Philipp Philippe Pierre Rafael Rainer Ralf Ralph Ramón Raymond Raúl René Ricardo Richard Robert Roberto "
        "Roger Roland Ronald Rubén Rudolf Ryan Samuel Santiago Scott Sean Sebastian Sergio Simon Stefan Stephen "
        "Steven Stéphane Sven Thierry Thomas Tim Timothy Tobias Tomás Tyler Ulrich Uwe Vicente Victor Vincent "
        "Walter Werner Wilhelm William Wolfgang Yves Zachary Álvaro Ángel Óscar "
        "Abdul Abdullah Ahmed Ali Amit Anil Arjun Bao Chen Chidi Emeka Haruto Hassan Hiroshi Hung Ibrahim Jamal Jun Kenji Kofi "
        "Kwame Kwasi Mahmoud Mehmet Minh Mustafa Omar Pradeep Rahul Raj Rajesh Ravi Rohan Sanjay Sipho Suresh Takeshi "
        "Tariq Tunde Vikram Wei Yusuf Zhang").split(),
    ("cyrillic", "f"): (
        "Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена "
        "Елизавета Жанна Зинаида Инна Ирина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда "
        "Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна Юлия Яна").split(),
    ("cyrillic", "m"): (
        "Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий "
        "Владимир Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Иван Игорь Илья Кирилл "
        "Константин Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Станислав Степан Фёдор Юрий "
        "Яков").split(),
}
# Common family names, which may follow another family name.
FAMILY_NAMES = (
    "Adams Allen Alonso Alvarez Álvarez Anderson Baker Bauer Becker Bernard Blanco Brown Campbell Carter Castro Clark Collins Davis "
    "Delgado Diaz Díaz Dominguez Domínguez Dubois Durand Edwards Evans Fernandez Fernández Fischer Flores Garcia García Gil Gomez Gómez "
    "Gonzalez González Green Gutierrez Gutiérrez Hall Harris Hernandez Hernández Hill Hoffmann Jackson Jimenez Jiménez Johnson Jones "
    "Kennedy King Klein Koch Lee Lewis Lopez López Martin Martín Martinez Martínez Meyer Miller Mitchell Molina Moore Morales Moreno "
    "Müller Muñoz Navarro Nelson Nguyen Ortega Ortiz Parker Perez Pérez Petit Phillips Ramirez Ramírez Ramos Richter Rivera Roberts "
    "Robinson Rodriguez Rodríguez Romero Rubio Ruiz Sanchez Sánchez Sanz Schmidt Schneider Schulz Scott Serrano Smith Suarez Suárez "
    "Taylor Thompson Torres Turner Vazquez Vázquez Wagner Walker Weber White Williams Wilson Wolf Wright Young").split()
# Forms of address; "M" needs its full stop.
TITLES = ("Mr Mrs Ms Miss Mister Sir Herr Herrn Frau Monsieur Madame Mademoiselle Mme Mlle Señor Señora Señorita Sr Sra Srta Don Doña "
          "Dr Dra Doctor Doktor Prof Professor Господин Госпожа").split()
# Words before a family name that stay as they are.
PARTICLES = "de del la le los du di da dos van von der den zu De Del La Le Los Du Di Da Van Von".split()
# Capitalized words that can follow a given name or a title without being a family name.
NOT_FAMILY = (
    "The And Or But In On At To Of For From With By As Is Are Was Were Has Have Had She It They We You His Her Their This That These "
    "Those If When Where Who What Why How Not Said Says Did Does Et Est Dans Pour Avec Il Elle Ils Que Qui Der Die Das Ein Eine Und "
    "Ist Hat War Im Mit Auf Für Sie Wir Ich El Los Las Una Es En Con Por Para И В На Он Она Это "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February April July August September October November December "
    "Street Avenue Road Station Park Square Bridge Beach Lake Falls River Island County Hotel").split()
# Words after a name that make it the name of a place or an organization.
NOT_PEOPLE = ("University College School Hospital Company Foundation Institute Museum Airport Society Prize Award Library Theatre "
              "Street Avenue Road Station Park Square Bridge Inc Ltd GmbH Institut Stiftung Universität Straße Platz").split()

# Letters of family names that stand in for each other.
NAME_LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúý", "àèìòù", "äëïöü", "âêîôû", "ãñõ", "åæø", "çðþ",
                "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "ъь")
NAME_LETTERS += tuple(letters.upper() for letters in NAME_LETTERS)


# Endings of Russian given names in the nominative and four other cases, and of family names in all of them.
GIVEN_CASES = (("й", "я", "ю", "ем", "е"), ("ия", "ии", "ию", "ией", "ии"), ("я", "и", "ю", "ей", "е"), ("а", "ы", "у", "ой", "е"),
               ("", "а", "у", "ом", "е"))
FAMILY_ENDING = re.compile("(.+?)((?:ов|ев|ёв|ин|ын)(?:а|у|ым|ой|е|ы|ых|ым|ыми)?|(?:ск|цк)(?:ий|ая|ого|ому|им|ом|ой|ую))")


def in_case(name: str, case: int) -> str:
    """A Russian given name in the nominative (0), genitive, dative or accusative, instrumental or prepositional case."""
    ending = next(e for e in GIVEN_CASES if name.endswith(e[0]))
    return name[:len(name) - len(ending[0])] + ending[case]


def _any_of(names: Iterable[str]) -> str:
    """A pattern for any of the names, sorted by first letter so that few are tried at a place."""
    tails: dict[str, list[str]] = {}
    for name in names:
        tails.setdefault(name[0], []).append(name[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"


_upper, _lower = "A-ZÀ-ÖØ-ÞА-ЯЁ", "a-zß-öø-ÿа-яё"
_part = rf"(?:[OD]['’]|Ma?c)?[{_upper}][{_lower}]+"
# Each given name with those that can stand in for it: of the same script, gender and case, and with accents only if it has some.
STAND_INS = {n: [x for x in names if x.isascii() == n.isascii()] for names in GIVEN_NAMES.values() for n in names}
for _gender in ("f", "m"):
    for _case in range(1, 5):
        _forms = [in_case(n, _case) for n in GIVEN_NAMES["cyrillic", _gender]]
        STAND_INS |= {n: _forms for n in _forms if n not in STAND_INS}
_given = _any_of(STAND_INS)
_family = (rf"(?:{_any_of(PARTICLES)}\x20){{0,3}}"
           rf"(?!{_any_of(TITLES + NOT_FAMILY)}\b){_part}(?:-{_part})*(?:(?:\x20y)?\x20{_any_of(FAMILY_NAMES)}\b)?")
_title = rf"(?:{_any_of(TITLES)}\.?|M\.)\x20"
DETECT = re.compile("|".join((
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    r"(?P<ip>(?<![\d.vV])(?<!ersion\x20)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b)",
    r"(?P<phone>(?<![\w+])(?:\+\d{1,3}[\x20.-]?(?:\(\d{1,4}\)[\x20.-]?)?\d{2,4}(?:[\x20.-]?\d{2,4}){1,4}"
    r"|\(\d{3}\)\x20?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\w])"
    # National forms, which are no part of a longer row of numbers: with a leading 0, then North America, Spain, Russia.
    r"|(?<![\w+.,])(?<!\d[\x20/-])(?:0[1-9](?:(?:\x20\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})"
    r"|(?=\(?(?:\d[\x20/()-]{0,3}){9,12}(?!\d))\(?0[1-9]\d{1,4}\)?[\x20/-]{1,3}\d{2,8}(?:[\x20-]\d{2,6}){0,4}"
    r"|(?:1[\x20.-])?(?:\([2-9]\d\d\)\x20?|[2-9]\d\d[\x20.-])[2-9]\d\d[\x20.-]\d{4}"
    r"|[6-9]\d\d(?:(?:\x20\d\d){3}|(?:[\x20-]\d{3}){2})"
    r"|8[\x20-]?\(?\d{3,5}\)?[\x20-]?\d{1,3}-\d\d-\d\d)(?!\w|[\x20.,/-]\d))",
    r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
    r"(?P<card>(?<![\w.-])\d(?:[\x20-]?\d){12,18}(?![\w-]|\.\d))")))
# Country codes of telephone numbers have one, two or three digits.
COUNTRY_CODE = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
PERSON = re.compile(rf"\b(?=[{_upper}])(?:(?:{_title})+(?P<called>(?:{_given}\x20|[{_upper}]\.\x20?)*)(?P<family>{_family})"
                    rf"|(?P<given>{_given}(?:-{_given})?\x20(?:{_given}\x20|[{_upper}]\.\x20?)*)(?P<last>{_family}))\b(?!\x20{_any_of(NOT_PEOPLE)}\b)")
NAME = re.compile(rf"\b{_part}\b|\b[{_upper}]{{2,}}\b")
HAS_NUMBER_OR_MAIL = re.compile(r"[\d@]")


class Surrogates:
    """Keyed replacements; equal keys give equal surrogates on every machine."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _number(self, *parts: object) -> int:
        text = "\x1f".join(map(str, parts)).encode("utf-8", "replace")
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=16).digest(), "big")

    def permuted(self, kind: str, n: int, size: int) -> int:
        """Another number below ``size``, never ``n`` itself unless it is the only one: a permutation.

        A Feistel network, walked until it lands in range, puts all numbers in a
        secret order; the result is the number after ``n`` in that order.
        """
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1

        def mixed(i: int, b: int) -> int:
            if half <= 128:
                return self._number(kind, size, i, b) & mask
            return int.from_bytes(hashlib.shake_256(self.key + f"{kind} {i} {b}".encode()).digest(half // 8 + 1), "big") & mask

        def place(n: int) -> int:
            a, b = n >> half, n & mask
            for i in range(6):
                a, b = b, a ^ mixed(i, b)
            return a << half | b

        def number_at(n: int) -> int:
            a, b = n >> half, n & mask
            for i in reversed(range(6)):
                a, b = b ^ mixed(i, a), a
            return a << half | b

        n = place(n)
        while n >= size:
            n = place(n)
        n = number_at((n + 1) % size)
        while n >= size:
            n = number_at(n)
        return n

    def reshaped(self, kind: str, value: str, alike: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> str:
        """A value of the same shape: digits for digits, letters for letters of the same case.

        Other characters stay where they are and change nothing else.
        """
        sets = [next((s for s in alike if c in s), None) for c in value]
        n, size = 0, 1
        for c, s in zip(value, sets):
            if s:
                n, size = n * len(s) + s.index(c), size * len(s)
        n = self.permuted(f"{kind} {' '.join(str(len(s)) for s in sets if s)}", n, size)
        out = []
        for c, s in zip(reversed(value), reversed(sets)):
            if s:
                n, i = divmod(n, len(s))
                c = s[i]
            out.append(c)
        return "".join(reversed(out))

    def card(self, value: str) -> str:
        """Keeps what the check digit says: valid numbers stay valid, others invalid."""
        at = max(i for i, c in enumerate(value) if c.isdigit())
        new = self.reshaped("card", value[:at])
        return new + str((int(value[at]) - _luhn(value[:at]) + _luhn(new)) % 10) + value[at + 1:]

    def iban(self, value: str) -> str:
        """Keeps the country, and check digits that fit stay fitting."""
        new = self.reshaped(f"iban {value[:2]}", value[4:])
        wrong_by = int(value[2:4]) - _iban_check(value[:2], value[4:])
        return f"{value[:2]}{(_iban_check(value[:2], new) - 2 + wrong_by) % 97 + 2:02d}{new}"

    def phone(self, value: str) -> str:
        """Keeps the country code or the digit that opens a national number."""
        digits = sum(c.isdigit() for c in value)
        start = (COUNTRY_CODE.match(value) or re.match(r"\(?0(?=[1-9])|[18](?=\D)" if digits == 11 else r"\(?0(?=[1-9])|", value)
                 or re.match("", value))[0]
        new = self.reshaped("phone", value[len(start):])
        while start[-1:] == "0" and new[0] == "0":  # 00 would start an international number
            new = self.reshaped("phone", new)
        return start + new

    def ip(self, value: str) -> str:
        a, b, c, d = map(int, value.split("."))
        n = self.permuted("ip", a << 24 | b << 16 | c << 8 | d, 1 << 32)
        return ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))

    def value(self, kind: str, value: str) -> str:
        if kind == "email":
            name, _, end = value.rpartition(".")
            return f"{self.reshaped(kind, name)}.{end}"
        return {"card": self.card, "ip": self.ip, "iban": self.iban, "phone": self.phone}.get(kind, lambda v: self.reshaped(kind, v))(value)

    def given(self, name: str) -> str:
        """Another given name of the same script and gender."""
        names = STAND_INS[name]
        return names[(names.index(name) + 1 + self._number("given") % (len(names) - 1)) % len(names)]

    def surname(self, name: str) -> str:
        """An invented family name of the same script and length; parts joined by a hyphen stay joined."""
        return "-".join(map(self._surname, name.split("-")))

    def _surname(self, part: str) -> str:
        """Russian endings stay, so that all cases of a name keep fitting together."""
        ending = FAMILY_ENDING.fullmatch(part)
        if ending:
            return self.reshaped("surname", ending[1], NAME_LETTERS) + ending[2]
        new = self.reshaped("surname", part, NAME_LETTERS)
        while FAMILY_ENDING.fullmatch(new):  # belongs to a name with that ending
            new = self.reshaped("surname", new, NAME_LETTERS)
        return new


def _luhn(digits: str) -> int:
    """The check digit that makes a number valid."""
    total = 0
    for i, c in enumerate(reversed([c for c in digits if c.isdigit()])):
        n = int(c) * (2 if i % 2 == 0 else 1)
        total += n - 9 if n > 9 else n
    return -total % 10


def _iban_check(country: str, rest: str) -> int:
    """The check digits, from 2 to 98, that make an account number valid."""
    return 98 - int("".join(str(int(c, 36)) for c in rest + country + "00" if c.isalnum())) % 97


def is_card(value: str) -> bool:
    """Sixteen digits, or another length with a card's first digit and check digit; not the number of a book."""
    digits = "".join(c for c in value if c.isdigit())
    return len(digits) == 16 or (digits[0] in "3456" and _luhn(digits[:-1]) == int(digits[-1]))


def replace_personal_data(text: str, make: Surrogates) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and ``(kind, value, surrogate)`` of everything replaced, in order of kind and place."""
    found: list[tuple[str, str, str]] = []

    def number(m: re.Match) -> str:
        if m.lastgroup == "card" and not is_card(m[0]):
            return m[0]
        found.append((m.lastgroup, m[0], make.value(m.lastgroup, m[0])))
        return found[-1][2]

    if HAS_NUMBER_OR_MAIL.search(text):
        text = DETECT.sub(number, text)
    return replace_people(text, make, found), found


def replace_people(text: str, make: Surrogates, found: list[tuple[str, str, str]]) -> str:
    """The text with surrogates for people's names, also where only one of their names stands; adds to ``found``."""
    people = [(m, "last" if m["last"] else "family") for m in PERSON.finditer(text)]
    if not people:
        return text
    families = {n for m, family in people for names in [NAME.findall(m[family])]
                for n in names if n == names[-1] or n not in PARTICLES}
    given = {n for m, _ in people for n in NAME.findall(m["given"] or m["called"] or "")}

    def family_name(m: re.Match) -> str:
        if m[0] not in families:
            return m[0]
        found.append(("surname", m[0], make.surname(m[0])))
        return found[-1][2]

    def given_name(m: re.Match) -> str:
        return make.given(m[0]) if m[0] in STAND_INS else m[0]

    def mention(m: re.Match) -> str:
        word, end = m[0], ""
        if word not in families | given and word[-1] == "s":  # genitive or plural
            word, end = word[:-1], "s"
        name = word.capitalize() if word.isupper() else word
        if name in families:
            new = make.surname(name)
            found.append(("surname", name, new))
        elif name in given:
            new = make.given(name)
        else:
            return m[0]
        return (new.upper() if word.isupper() else new) + end

    out, at = [], 0
    for m, family in people:
        first = m.start("given" if m["given"] else "called" if m["called"] else family)
        out += [NAME.sub(mention, text[at:m.start()]), text[m.start():first],
                NAME.sub(given_name, text[first:m.start(family)]), NAME.sub(family_name, m[family])]
        at = m.end()
    return "".join(out) + NAME.sub(mention, text[at:])


def with_surrogates(docs: DataFrame, key: str | None = None, counts: str | None = "replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a map from kind to number of places.

    Everything else in a text stays as it is; a null text stays null. The map is the
    new column ``counts``, which takes the place of one with that name; with None
    there is no map, and all other columns are untouched. Equal keys give equal
    surrogates in different runs.
    """
    key = key or secrets.token_hex(32)
    kept = [c for c in docs.columns if c != counts]
    schema = docs.select(kept).schema
    if counts:
        schema = schema.add(counts, MapType(StringType(), LongType()))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = Surrogates(key)
        for batch in batches:
            texts, numbers = [], []
            for value in batch["text"]:
                text, found = (None, []) if value.as_py() is None else replace_personal_data(value.as_py(), make)
                kinds = [kind for kind, _, _ in found]
                texts.append(text)
                numbers.append([(k, kinds.count(k)) for k in sorted(set(kinds))])
            columns = {c: batch[c] for c in kept} | {"text": pa.array(texts, batch["text"].type)}
            if counts:
                columns[counts] = pa.array(numbers, pa.map_(pa.string(), pa.int64()))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.select(kept).mapInArrow(replace, schema)


def private_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates for its personal data, and how much was replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
