"""Labeled training examples for the default PII tagger. All names and secrets are synthetic.

Names are mostly random syllables, so the tagger must learn from context. People and non-PII
entities then recur in the same neutral sentences, where only a skip edge can distinguish them.
"""

import random
import re
import string

from subscriber_mart.llm.crf import Span

GIVEN_NAMES = """
    Ahmed Alice Anna Carlos David Elena Emily Fatima Hans James Jane John Laura Maria Mary Michael
    Pierre Priya Robert Sarah Sophie Thomas""".split()
SYLLABLES = "ba cor del fi gan hol jo ka lem mi nor ok pa quin ros sa tev ul vin wa yor zel".split()
COMMON_WORDS = """
    a about and are as at be by for from in is it name new of on one that the this to was we with
    der die und von mit de la le les et un el los que y""".split()
TITLES = "Mr Mr. Mrs. Ms. Dr Dr. Prof. Herr Frau Mme Señor".split()
STREET_SUFFIXES = "Street St Road Avenue Ave Lane Drive Boulevard".split()
SECRET_NAMES = (
    "password passwd pwd passphrase secret token api_key apikey access_token".split()
)

PERSON_TEMPLATES = (
    *(f"{title} {{person}}" for title in TITLES),
    *(
        f"{field}: {{person}}\n"
        for field in "Name Author Patient Customer Contact Signed".split()
    ),
    "my name is {person}",
    "their name is {person}",
    "Dear {person},",
    "Sincerely,\n{person}\n",
    "Best regards,\n{person}\n",
    "written by {person}",
    "please contact {person}",
    "{person} said",
    "{person} wrote",
    "ich heiße {person}",
    "je m'appelle {person}",
    "me llamo {person}",
)
ADDRESS_TEMPLATES = (
    "lives at {address}",
    "Address: {address},",
    "ship to {address}",
    "{address}",
)
SECRET_TEMPLATES = (
    "={secret}",
    ' = "{secret}"',
    ": {secret}",
    " = {secret}",
    '="{secret}"',
    " is {secret}",
)
NON_PII_TEMPLATES = (
    "made by {thing}",
    "this is {thing}",
    "the capital is {thing}",
    "under the {thing} {thing} License, version {number}.{number}",
    "Title: {thing}\n",
    "in {thing}",
    "chapter {number}. {thing}",
    "about {number} {thing}",
    "call ({number}) {number}-{number} {thing}",
    "{number}.{number}.{number} {thing}",
    "commit {code}",
    "id={code}",
    'checksum = "{code}"',
    "page={number}",
    "a token of the secret",
    "the password is new",
)


def generate_examples(
    num_examples: int = 1_500, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(num_examples)]


def _generate_example(rng: random.Random) -> tuple[str, list[Span]]:
    given_name = (
        rng.choice(GIVEN_NAMES) if rng.random() < 0.3 else _random_word(rng).title()
    )
    family_name = _random_word(rng).title()
    entity = _random_word(rng).title()
    secret = _random_code(rng)
    code = _random_code(rng)
    non_pii_entities = (
        f"{_random_word(rng).title()} {entity}",
        entity,
        _random_word(rng).title(),
        _random_word(rng).upper(),
    )
    slot_values = {
        "person": (f"{given_name} {family_name}", family_name),
        "thing": non_pii_entities,
        "address": (
            f"{rng.randrange(999)} {_random_word(rng).title()} {rng.choice(STREET_SUFFIXES)}",
        ),
        "number": [str(rng.randrange(10**digits)) for digits in (1, 2, 3, 4, 16)],
        "secret": (secret,),
        "code": (code,),
    }
    phrases = [*rng.choices(NON_PII_TEMPLATES, k=2), "{thing}", "{thing}", ""]
    if rng.random() < 0.7:
        phrases += [rng.choice(PERSON_TEMPLATES), *["{person}"] * rng.randrange(3)]
    if rng.random() < 0.4:
        phrases += [rng.choice(SECRET_NAMES) + rng.choice(SECRET_TEMPLATES)]
        phrases += rng.choices(("{secret}", "{code}", "", ""))
    if rng.random() < 0.2:
        phrases.append(rng.choice(ADDRESS_TEMPLATES))
    if rng.random() < 0.2:
        repeated_words = [
            _random_word(rng).title() + _random_separator(rng)
            for _ in range(rng.randint(1, 6))
        ]
        phrases.append("".join(repeated_words * rng.randint(2, 6)).rstrip())
    if rng.random() < 0.3:
        isolated_keyword = rng.choice(STREET_SUFFIXES + SECRET_NAMES).title()
        phrases.append(
            f"{_random_word(rng)}{_random_separator(rng)}{isolated_keyword}{_random_separator(rng)}".rstrip()
        )
    if rng.random() < 0.15:
        vocabulary = [
            *rng.sample(COMMON_WORDS, 4),
            *(_random_word(rng) for _ in range(12)),
        ]
        apply_case = rng.choice((str.upper, str.title))
        phrases.append(
            "".join(
                apply_case(word) + _random_separator(rng)
                for word in rng.choices(vocabulary, k=40)
            )
        )
    rng.shuffle(phrases)

    template = " ".join(_generate_sentence(rng, phrase) for phrase in phrases)
    text, spans = "", []
    for literal, slot in re.findall(r"([^{]*)(?:\{(\w+)\})?", template):
        text += literal
        if slot:
            value = rng.choice(slot_values[slot])
            if slot in ("person", "address", "secret"):
                spans.append((slot, len(text), len(text) + len(value)))
            text += value
    return text, spans


def _generate_sentence(rng: random.Random, phrase: str) -> str:
    words = [
        rng.choice(COMMON_WORDS) if rng.random() < 0.5 else _random_word(rng)
        for _ in range(rng.randint(2, 4))
    ]
    words.insert(rng.randint(0, len(words)), phrase)
    sentence = " ".join(filter(None, words))
    return sentence[0].upper() + sentence[1:] + rng.choice(".....!?")


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def _random_separator(rng: random.Random) -> str:
    """Return a separator. Half are noise, so the tagger learns that unseen contexts are non-PII."""
    noise = "".join(rng.choices("!#$%&*+/;<>?^|~", k=3)) + " "
    return noise if rng.random() < 0.5 else rng.choice((" ", ", ", ". ", ".\n"))


def _random_code(rng: random.Random) -> str:
    letters = rng.choice(("abcdef", "ABCDEF", string.ascii_letters))
    characters = rng.choices(letters + string.digits, k=rng.choice((7, 11, 19, 39)))
    return "".join(characters) + rng.choice(string.digits)
