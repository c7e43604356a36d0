"""Synthetic labelled findings for bootstrapping a secret filter until a team has its own training data.

Every value is generated from hashes and dictionary words; none is a real credential.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    initcap,
    lit,
    printf,
    regexp_replace,
    sha2,
    split,
    unhex,
    upper,
)

from daymark.llm.expressions import deterministic_uniform

# Words common in source code identifiers, regardless of the corpus language.
PROGRAMMING_WORDS = tuple("""
    account address admin application buffer cache client config connection content context create database default
    error event example factory file handler header index manager message name number object password query request
    response result secret server service session settings string system table test token update user value version
    """.split())

# In the templates below, "{hex:40}" expands to the first 40 characters of the "hex" field.
_TEMPLATE_FIELD = re.compile(r"\{(\w+):?(\d*)}")

# Text that immediately precedes a value.
_PASSWORD_PREFIXES = (
    "password=",
    "password: ",
    'passwd = "',
    "DB_PASSWORD=",
    '"pwd": "',
    "postgres://{word}:",
)
_KEY_PREFIXES = (
    'token = "',
    "token=",
    "api_key: ",
    "API_KEY=",
    "secret='",
    '"client_secret": "',
    "Bearer ",
    "key is ",
)
_BENIGN_PREFIXES = (
    "commit ",
    "sha256: ",
    "md5=",
    'checksum = "',
    "request_id=",
    '"id": "',
    "ETag: ",
    "public key: ",
)
_NEUTRAL_PREFIXES = ("", "", "", "{word}=", "{word}: ", '{word} = "')

# Value templates.
_PROVIDER_TOKEN_TEMPLATES = (
    "AKIA{upper:16}",
    "AKIA{capitals:16}",
    "ASIA{upper:16}",
    "ghp_{mixed:36}",
    "glpat-{mixed:20}",
    "hf_{mixed:34}",
    "xoxb-{digits:12}-{mixed:24}",
    "sk_live_{mixed:24}",
    "sk-{hex:48}",
    "AIza{mixed:35}",
    "ghp_{hex:36}",
    "eyJ{mixed:17}.eyJ{upper:40}.{mixed:43}",
    "-----BEGIN PRIVATE KEY-----\n{base64}\n-----END PRIVATE KEY-----",
)
_RANDOM_TOKEN_TEMPLATES = (
    "{hex:12}",
    "{hex:16}",
    "{hex:20}",
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    "{mixed:12}",
    "{mixed:20}",
    "{mixed:32}",
    "{upper:24}",
    "{base64:40}",
    "{base64:43}=",
    "{uuid}",
)
_PASSWORD_TEMPLATES = (
    "{word}{digits:2}",
    "{Word}{digits:4}!",
    "{Word}{Other}{digits:1}",
    "{word}_{mixed:4}",
    "{mixed:8}",
)
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "your-{word}-token",
    "xxxxxxxxxxxxxxxxxxxx",
    "********",
    "changeme",
    "<{word}_{other}>",
    "$TOKEN_{capitals:4}",
    "os.environ[",
    "AKIA{upper:9}EXAMPLE",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxx",
    "[SECRET]",
)
_IDENTIFIER_TEMPLATES = (
    "{word}{Other}{Word}",
    "{word}_{other}_{word}",
    "{word}.{other}",
    "get{Word}{Other}(",
    "{WORD}_{OTHER}",
)
_BENIGN_TEMPLATES = (
    *_IDENTIFIER_TEMPLATES,
    "{word}{other}",
    "{Word}",
    "{WORD}{OTHER}{WORD}",
    "{WORD}{OTHER}{OTHER}{WORD}",
    "{digits:16}",
    "{digits:8}",
    "com/{word}/{other}/{digits:4}",
    "{word}-{other}-{digits:4}",
    "20{digits:2}-01-15T10",
    "{Word}-2.0",
)

_ALL_PATHS = (
    "",
    "web",
    "news/{word}.html",
    "src/{word}.py",
    "config/{word}.yml",
    ".env",
    "tests/test_{word}.py",
)
_LIVE_PATH = _ALL_PATHS[:-1]
_TEST_PATH = ("tests/test_{word}.py", "docs/{word}.md", "examples/{word}.js")


class _Case(NamedTuple):
    """A label and the path, prefix and value templates it applies to."""

    is_secret: bool
    paths: Sequence[str]
    leads: Sequence[str]
    values: Sequence[str]


_CASES = (
    _Case(True, _ALL_PATHS, _NEUTRAL_PREFIXES, _PROVIDER_TOKEN_TEMPLATES),
    _Case(
        True,
        _ALL_PATHS,
        _KEY_PREFIXES + _BENIGN_PREFIXES + _NEUTRAL_PREFIXES,
        _PROVIDER_TOKEN_TEMPLATES,
    ),
    _Case(True, _ALL_PATHS, _KEY_PREFIXES, _RANDOM_TOKEN_TEMPLATES),
    _Case(True, _ALL_PATHS, _PASSWORD_PREFIXES, _RANDOM_TOKEN_TEMPLATES),
    _Case(True, _LIVE_PATH, _PASSWORD_PREFIXES, _PASSWORD_TEMPLATES),
    _Case(False, _TEST_PATH, _PASSWORD_PREFIXES, _PASSWORD_TEMPLATES[:3]),
    _Case(False, _ALL_PATHS, _BENIGN_PREFIXES, _RANDOM_TOKEN_TEMPLATES),
    _Case(False, _ALL_PATHS, _NEUTRAL_PREFIXES, _RANDOM_TOKEN_TEMPLATES),
    _Case(
        False,
        _ALL_PATHS,
        _PASSWORD_PREFIXES + _KEY_PREFIXES + _NEUTRAL_PREFIXES,
        _PLACEHOLDERS,
    ),
    _Case(False, _ALL_PATHS, _KEY_PREFIXES, _IDENTIFIER_TEMPLATES),
    _Case(False, _ALL_PATHS, _NEUTRAL_PREFIXES, _BENIGN_TEMPLATES),
    _Case(False, _ALL_PATHS, _NEUTRAL_PREFIXES + _BENIGN_PREFIXES, _BENIGN_TEMPLATES),
)


def _random_choice(options: Sequence[str], salt: str) -> Column:
    index = (deterministic_uniform("id", lit(salt)) * len(options)).cast("int")
    return split(lit("\t".join(options)), "\t")[index]


def _template_field_values(dictionary: Sequence[str]) -> dict[str, Column]:
    digest = sha2(col("id").cast("string"), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    alphanumeric = regexp_replace(base64, "[+/]", "")
    word = _random_choice(dictionary, "word")
    other_word = _random_choice(dictionary, "other")
    return {
        "hex": digest,
        "uuid": regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "digits": regexp_replace(digest, "[a-f]", ""),
        "base64": base64,
        "mixed": alphanumeric,
        "upper": upper(alphanumeric),
        "capitals": upper(regexp_replace(alphanumeric, "[0-9]", "")),
        "word": word,
        "Word": initcap(word),
        "WORD": upper(word),
        "other": other_word,
        "Other": initcap(other_word),
        "OTHER": upper(other_word),
    }


def generate_training_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 4800, seed: int = 0
) -> DataFrame:
    """Generate findings (``path``, ``before``, ``value``, ``after``, ``is_secret``) using words from ``dictionary``."""
    fields = _template_field_values(dictionary or PROGRAMMING_WORDS)
    case_index = (col("id") % len(_CASES)).cast("int")

    def to_printf_spec(match: re.Match) -> str:
        return f"%{list(fields).index(match[1]) + 1}$.{match[2] or 200}s"

    def render_template(attr: str, prefix: str = "") -> Column:
        formats = (
            [
                _TEMPLATE_FIELD.sub(to_printf_spec, prefix + template)
                for template in getattr(case, attr)
            ]
            for case in _CASES
        )
        return printf(
            array(*(_random_choice(options, attr) for options in formats))[case_index],
            *fields.values(),
        )

    return spark.range(seed * count, (seed + 1) * count).select(
        render_template("paths").alias("path"),
        render_template("leads", "{other} {word} ").alias("before"),
        render_template("values").alias("value"),
        concat(lit(" "), fields["other"]).alias("after"),
        lit([case.is_secret for case in _CASES])[case_index].alias("is_secret"),
    )
