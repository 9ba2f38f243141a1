"""Synthetic labelled training data for the secret tagger.

Real credentials must not be collected into a training set. Random values in common formats work just
as well when embedded in prose from the corpus and in config files, alongside similar-looking
non-secrets (hard negatives). All credentials generated here are fake.
"""

import random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

Example = list[tuple[str, bool]]

_ALPHANUMERIC = ascii_letters + digits
_HEX = digits + "abcdef"
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "_-"

# Publicly documented access token prefixes, with the alphabet and length of the token body.
_TOKEN_FORMATS = (
    ("AKIA", ascii_uppercase + digits, 16),
    ("ASIA", ascii_uppercase + digits, 16),
    ("AIza", _URL_SAFE, 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 40),
)
_SECRET_NAMES = "password passwd pwd passphrase secret token api_key apikey access_key private_key auth".split()
_NON_SECRET_NAMES = "name host path user version region id commit checksum etag class title url color image timeout".split()
_NAME_PREFIXES = ("", "", "db_", "client_", "app.", "service-", "admin_")
_ASSIGNMENTS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ('="', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_SECRET_PHRASES = (
    "Authorization: Bearer ",
    "Authorization: Basic ",
    "the password is ",
    "with token ",
    "--password ",
)
_NON_SECRET_PHRASES = (
    "see commit ",
    "order number ",
    "request id ",
    "in the file ",
    "by calling ",
    "",
)
_NON_SECRET_SENTENCES = (
    "Please choose a new password before signing in again.",
    "The secret of good documentation is understanding the reader.",
    "Each token represents approximately four characters.",
    "password = os.environ['DB_PASSWORD']",
    "token: null",
    "api_key = settings.api_key",
    "Internationalization and telecommunications were discussed in 2019, on pages 12-14.",
)


class ExampleGenerator:
    """Generates training examples as lists of ``(text, is_secret)`` segments."""

    def __init__(self, seed: int):
        self._rng = random.Random(seed)

    def in_prose(self, prose: str) -> Example:
        """Insert a secret or a hard negative into ``prose`` at a random word boundary."""
        words = (prose or self._rng.choice(_NON_SECRET_SENTENCES)).split(" ")
        index = self._rng.randrange(len(words) + 1)
        segments = self._rng.choice([self._leak, self._decoy])()
        return [
            (" ".join([*words[:index], ""]), False),
            *segments,
            (" ".join(["", *words[index:]]), False),
        ]

    def settings_file(self) -> Example:
        line_generators = self._rng.choices(
            [self._leak, self._decoy], [1, 3], k=self._rng.randint(1, 6)
        )
        return [
            segment
            for generate_line in line_generators
            for segment in (*generate_line(), ("\n", False))
        ]

    def _leak(self) -> Example:
        choice = self._rng.choice
        prefix, suffix = self._assignment(_SECRET_NAMES)
        pem_label = choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY-----"
        key_lines = [
            self._random(_BASE64, 64, 64) for _ in range(self._rng.randint(1, 4))
        ]
        key_lines.append(self._random(_BASE64, 8, 60))
        url_prefix = f"{choice(['postgres', 'mysql', 'https'])}://{self._word()}:"
        prefix, secret, suffix = choice(
            [
                (prefix, self._password(), suffix),
                (prefix, self._key(), suffix),
                (prefix, self._issued(), suffix),
                (
                    choice(_SECRET_PHRASES),
                    choice([self._key, self._issued, self._password])(),
                    "",
                ),
                ("", self._issued(), ""),
                (url_prefix, self._password(), f"@{self._word()}.example"),
                (
                    f"-----BEGIN {pem_label}\n",
                    "\n".join(key_lines),
                    f"\n-----END {pem_label}",
                ),
            ]
        )
        return [(prefix, False), (secret, True), (suffix, False)]

    def _decoy(self) -> Example:
        choice, word = self._rng.choice, self._word
        value = choice(
            [
                word(),
                self._random(digits, 1, 14),
                self._random(_HEX, 6, 12),
                "-".join(self._random(_HEX, size, size) for size in (8, 4, 4, 4, 12)),
                choice(".-:/").join(
                    self._random(digits, 1, 4) for _ in range(self._rng.randint(2, 4))
                ),
                choice("_-/.").join(word() for _ in range(self._rng.randint(2, 5))),
                "".join(word().capitalize() for _ in range(self._rng.randint(2, 4))),
                f"{word()}_{word()}".upper(),
                f"{word()}{self._random(digits, 0, 3)}@{word()}{self._random(digits, 0, 1)}.example",
                f"https://{word()}.example/{word()}/{self._random(digits, 1, 6)}",
            ]
        )
        prefix, suffix = choice(
            [self._assignment(_NON_SECRET_NAMES), (choice(_NON_SECRET_PHRASES), "")]
        )
        return [
            (
                (
                    choice(_NON_SECRET_SENTENCES)
                    if self._rng.random() < 0.15
                    else prefix + value + suffix
                ),
                False,
            )
        ]

    def _assignment(self, names: list[str]) -> tuple[str, str]:
        choice = self._rng.choice
        separator, suffix = choice(_ASSIGNMENTS)
        return (
            choice([str.lower, str.upper, str.title])(
                choice(_NAME_PREFIXES) + choice(names)
            )
            + separator,
            suffix,
        )

    def _issued(self) -> str:
        if self._rng.random() < 0.15:
            return ".".join(
                jwt_prefix + self._random(_URL_SAFE, 20, 60)
                for jwt_prefix in ("eyJ", "eyJ", "")
            )
        prefix, alphabet, length = self._rng.choice(_TOKEN_FORMATS)
        return prefix + self._random(alphabet, length, length)

    def _key(self) -> str:
        return self._random(
            self._rng.choice([_HEX, _BASE64, _URL_SAFE, _ALPHANUMERIC]), 16, 64
        )

    def _password(self) -> str:
        parts = [self._random(_ALPHANUMERIC, 4, 9), self._random(_ALPHANUMERIC, 4, 9)]
        return self._rng.choice(["", "", "", "!", "#", "$", "*"]).join(parts)

    def _word(self) -> str:
        return self._random(ascii_lowercase, 3, 9)

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._rng.choices(alphabet, k=self._rng.randint(min_length, max_length))
        )
