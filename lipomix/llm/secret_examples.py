"""Synthetic labelled findings to bootstrap training until a team has enough labelled data.

All values are randomly generated to resemble credentials or false positives. None is real.
"""

import json
import random
import re
import string
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lipomix.llm.secret_scan import SecretFilter, find_candidates
from lipomix.sources.tables import create_local_table

N_EXAMPLES = 5000

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Common API key formats: the prefix, then the alphabet and length of the random part.
_VENDOR_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk-", _HEX, 32),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
)
# Variable names that hold credentials, followed by names that hold other random strings.
_SECRET_NAMES = (
    "access_token api_key apiKey auth_token aws_secret_access_key client_secret credentials"
    " db_password key passwd password private_key pwd secret secret_key token"
).split()
_PASSWORD_NAMES = (
    "admin_password db_pass db_password passphrase passwd password pwd secret".split()
)
_DIGEST_NAMES = (
    "build cache_key checksum commit digest etag fingerprint hash integrity md5 public_key"
    " request_id revision sha1 sha256 trace_id uuid"
).split()
# Variable names that look credential-related but hold no secrets.
_HARMLESS_NAMES = (
    "foreign_key hotkey key key_name keyword partition_key password_field password_file"
    " primary_key secret_name sort_key token_type token_url tokenizer"
).split()
_PLACEHOLDERS = (
    "${{{upper}}} ${upper} %{upper}% <{name}> [SECRET] {{{{{name}}}}} {upper} changeme"
    " example_{name} insert-{name}-here os.environ[{upper}] os.getenv({upper}) REDACTED self.{name}"
    " settings.{upper} xxxxxxxxxxxxxxxx your_{name}_here ******** 0000000000 1234567890"
).split()
_ASSIGNMENTS = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
)
_LEETSPEAK_TABLES = str.maketrans("aeios", "@310$"), str.maketrans("aeio", "4310")
_PRODUCTION_PATHS = (
    ".env",
    "config/production.yaml",
    "deploy/secrets.json",
    "src/settings.py",
)
_SAMPLE_PATHS = (
    "README.md",
    "docs/setup.md",
    "examples/config.sample",
    "package-lock.json",
)


def load_dictionary_words(tokenizer_path: str | Path) -> list[str]:
    """Load whole words of four or more letters from the vocabulary of a ``tokenizers`` file."""
    vocabulary = json.loads(Path(tokenizer_path).read_bytes())["model"]["vocab"]
    word_pattern = re.compile("[Ġ▁]([a-z]{4,})|([a-z]{4,})</w>")
    return sorted({m[1] or m[2] for m in map(word_pattern.fullmatch, vocabulary) if m})


def generate_synthetic_findings(
    spark: SparkSession, words: list[str], n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Scan synthetic lines and return the candidates, labelled with ``is_secret``."""
    generator = _SyntheticLineGenerator(words, seed)
    rows = [
        (doc_id, *generator.draw(is_secret=doc_id % 2 == 1))
        for doc_id in range(n_examples)
    ]
    synthetic_df = create_local_table(
        spark, rows, "doc_id long, text string, source string"
    )
    return find_candidates(synthetic_df).selectExpr("*", "doc_id % 2 = 1 AS is_secret")


def train_baseline_filter(
    spark: SparkSession, tokenizer_path: str | Path
) -> SecretFilter:
    """Train a filter on synthetic findings, using the tokenizer's words as the dictionary."""
    words = load_dictionary_words(tokenizer_path)
    return SecretFilter.fit(generate_synthetic_findings(spark, words), words)


class _SyntheticLineGenerator:
    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def draw(self, is_secret: bool) -> tuple[str, str]:
        """Generate a line of text and its source path. Any path can occur with either label."""
        choice = self._random.choice
        snippet = self._secret() if is_secret else self._look_alike()
        if self._random.random() < 0.1:
            snippet = snippet.upper()
        typical_paths = _PRODUCTION_PATHS if is_secret else _SAMPLE_PATHS
        path = choice(
            [
                *typical_paths,
                *_PRODUCTION_PATHS,
                *_SAMPLE_PATHS,
                *self._some_words(6, 6),
                "",
            ]
        )
        return (
            " ".join([*self._some_words(0, 4), snippet, *self._some_words(0, 4)]),
            path,
        )

    def _secret(self) -> str:
        choice = self._random.choice
        prefix, alphabet, length = choice(_VENDOR_FORMATS)
        vendor_key = prefix + self._string(alphabet, length, length)
        random_password = self._string(
            _ALPHANUMERIC + choice(["", "!#$%*", "!#$%&*+,;?^~" * 2]), 8, 20
        )
        human_password = self._chosen_password()
        jwt = ".".join(f"eyJ{self._string(_ALPHANUMERIC, 17, 60)}" for _ in range(3))
        pem_body = "\n".join(
            self._string(_BASE64, 64, 64) for _ in range(choice([1, 3, 12]))
        )
        return choice(
            [
                vendor_key,
                vendor_key,
                choice([jwt, f"Authorization: Bearer {choice([jwt, self._noise()])}"]),
                self._url(choice([random_password, human_password])),
                f"-----BEGIN {choice(['', 'RSA ', 'OPENSSH '])}PRIVATE KEY-----\n{pem_body}\n-",
                self._assign(choice(_SECRET_NAMES), choice([vendor_key, jwt])),
                self._assign(choice(_SECRET_NAMES + _PASSWORD_NAMES), random_password),
                self._assign(choice(_PASSWORD_NAMES), human_password),
                self._assign(choice(_PASSWORD_NAMES), human_password),
                self._assign(choice(_SECRET_NAMES), self._noise()),
                self._assign(choice(_SECRET_NAMES), self._noise()),
            ]
        )

    def _look_alike(self) -> str:
        choice = self._random.choice
        name = choice(_SECRET_NAMES)
        words = self._some_words(3, 5)
        placeholder = choice(_PLACEHOLDERS).format(name=name, upper=name.upper())
        identifier = (
            words[0] + "".join(map(str.title, words[1:])) + choice(["", "2", "V3"])
        )
        unique_id = str(uuid.UUID(int=self._random.getrandbits(128), version=4))
        prefix, _, length = choice(_VENDOR_FORMATS)
        config_value = choice("_-./").join(
            [*words[:2], *choice([[], [], ["v2"], ["2024"], ["id"]])]
        )
        return choice(
            [
                choice([identifier, unique_id, "/".join(words) + "/v2"]),
                choice([self._string(_HEX, 32, 64), prefix + choice("xX0") * length]),
                self._url(choice([placeholder, "password", "pass"])),
                f"data:image/png;base64,{self._string(_BASE64, 60, 400)}",
                f"{choice(_DIGEST_NAMES)} {self._noise()}",
                self._assign(choice(_DIGEST_NAMES), choice([self._noise(), unique_id])),
                self._assign(name, placeholder),
                self._assign(
                    name, choice([identifier, words[0], "_".join(words[:2]) + "()"])
                ),
                self._assign(
                    name, choice([placeholder, "/" + "/".join(words), ".".join(words)])
                ),
                self._assign(
                    choice(_HARMLESS_NAMES), choice([words[0].title(), config_value])
                ),
                f'"{name}": "{" ".join(words).capitalize()}{choice(["", ".", "?"])}"',
            ]
        )

    def _chosen_password(self) -> str:
        """Generate a human-style password from one or two words, digits and an optional symbol."""
        choice = self._random.choice
        randint = self._random.randint
        stem = "".join(
            map(choice([str.title, str.title, str.lower]), self._some_words(1, 2))
        )
        if self._random.random() < 0.25:
            stem = stem.translate(choice(_LEETSPEAK_TABLES))
        number = choice([randint(0, 99), randint(1950, 2030), randint(100, 9999), 123])
        symbol = choice(["", "", "!", choice("!#$*?@_")])
        return choice(
            [
                f"{stem}{number}{symbol}",
                f"{stem}{number}{symbol}",
                f"{stem}{symbol}{number}",
            ]
        )

    def _url(self, password: str) -> str:
        scheme = self._random.choice(
            ["amqp", "https", "mongodb", "mysql", "postgres", "redis"]
        )
        user, host = self._some_words(2, 2)
        return f"{scheme}://{user}:{password}@{host}.example.com/main"

    def _assign(self, name: str, value: str) -> str:
        choice = self._random.choice
        return choice(_ASSIGNMENTS).format(
            choice([name, name, name.upper(), name.title()]), value
        )

    def _noise(self) -> str:
        return self._string(self._random.choice([_HEX, _ALPHANUMERIC, _BASE64]), 20, 64)

    def _string(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _some_words(self, min_words: int, max_words: int) -> list[str]:
        return self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
