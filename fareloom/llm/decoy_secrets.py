"""Synthetic credentials in common formats, used to train the secret tagger on cases that regexes miss.

All values come from a seeded random generator; none is a real credential.
"""

from __future__ import annotations

import string
from random import Random

_HEX_DIGITS = "0123456789abcdef"
_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_PROSE_LETTERS = string.ascii_lowercase + "áäçèéñóöü"
# Provider-specific key prefixes, common secret field names, and templates for the surrounding line.
_API_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "npm_",
    "hf_",
    "AIza",
)
_SECRET_FIELD_NAMES = (
    "password",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "private_key",
    "access_key",
    "credential",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}: {value}",
    "{name}={value}",
    "--{name} {value}",
    "the {name} is {value}",
)
_API_KEY_TEMPLATES = (
    *_ASSIGNMENT_TEMPLATES,
    "Authorization: Bearer {value}",
    "https://deploy:{value}@host.example",
    "'{value}'",
    "{value}",
)
_BENIGN_FIELD_NAMES = (
    "name",
    "version",
    "order",
    "color",
    "date",
    "user",
    "file",
    "address",
)


def generate_secret_line(rng: Random) -> tuple[str, str, str]:
    """Generate a positive example as (prefix, secret, suffix). Weak secrets are always preceded by a field name."""
    is_weak = rng.random() < 0.25
    secret = (
        _draw(rng, _LETTERS_AND_DIGITS, 7, 14) + rng.choice(string.digits)
        if is_weak
        else _generate_key(rng)
    )
    prefix, suffix = rng.choice(
        _ASSIGNMENT_TEMPLATES if is_weak else _API_KEY_TEMPLATES
    ).split("{value}")
    return prefix.format(name=rng.choice(_SECRET_FIELD_NAMES)), secret, suffix


def generate_benign_line(rng: Random) -> str:
    """Generate a hard negative: a line that looks technical or mentions secrets but contains none."""
    word = _draw(rng, string.ascii_lowercase, 3, 9)
    number = _draw(rng, string.digits, 1, 4)
    values = (
        _draw(rng, string.digits, 1, 19),
        ".".join(_draw(rng, string.digits, 1, 3) for _ in range(rng.randint(2, 4))),
        "-".join(_draw(rng, string.digits, 2, 4) for _ in range(3)),
        "-".join(
            _draw(rng, _HEX_DIGITS, length, length) for length in (8, 4, 4, 4, 12)
        ),
        "".join(
            _draw(rng, string.ascii_lowercase, 3, 8).title()
            for _ in range(rng.randint(2, 5))
        ),
        _draw(
            rng, rng.choice((string.ascii_lowercase, string.ascii_uppercase)), 12, 40
        ),
        " ".join([_draw(rng, _PROSE_LETTERS, 8, 30).title()] * rng.randint(1, 6)),
        f"{word}.{number}@{word}{number}.example.org",
        f"#{_draw(rng, _HEX_DIGITS, 6, 6)}",
        f"{word}{number}.txt",
    )
    if rng.random() < 0.15:
        return f"the {rng.choice(_SECRET_FIELD_NAMES)} is {word}"
    template = rng.choice((*_ASSIGNMENT_TEMPLATES, "{value}", "{value}"))
    return template.format(
        name=rng.choice(_BENIGN_FIELD_NAMES), value=rng.choice(values)
    )


def _generate_key(rng: Random) -> str:
    keys = (
        rng.choice(_API_KEY_PREFIXES) + _draw(rng, _LETTERS_AND_DIGITS, 20, 48),
        _draw(rng, _LETTERS_AND_DIGITS + "+/", 30, 60)
        + rng.choice(string.ascii_letters),
        _draw(rng, rng.choice((_HEX_DIGITS, _HEX_DIGITS.upper())), 32, 64),
        "AKIA"
        + _draw(rng, string.ascii_uppercase + string.digits, 15, 15)
        + rng.choice(string.digits),
        "eyJ" + ".".join(_draw(rng, _LETTERS_AND_DIGITS, 16, 44) for _ in range(3)),
    )
    return rng.choice(keys)


def _draw(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
