"""Synthetic labelled findings to bootstrap a secret-scan model until a team has its own reviewed findings.

All values are generated from hashes using the templates below; none is a real credential.
"""

from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    create_map,
    get,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.secret_scan import DICTIONARY

_SYLLABLES = list(
    map(
        "".join,
        product([*"bcdfglmnprstvw", "ch", "st", "tr", ""], "aeiou", ["", "", *"nrts"]),
    )
)

# In a template, «pool:n» expands to n tokens sampled from the named pool.
TOKEN_POOLS = {
    "digit": list(digits),
    "hex": list(digits + "abcdef"),
    "HEX": list(digits + "ABCDEF"),
    "lower": list(ascii_lowercase),
    "base32": list(ascii_uppercase + "234567"),
    "alnum": list(ascii_letters + digits),
    "base64": list(ascii_letters + digits + "+/"),
    "any": list(ascii_letters + digits + "!#$%*+-?^_"),
    "word": DICTIONARY.split(),
    "Word": DICTIONARY.title().split(),
    "WORD": DICTIONARY.upper().split(),
    "syl": _SYLLABLES,
    "Syl": [syllable.title() for syllable in _SYLLABLES],
    "SYL": [syllable.upper() for syllable in _SYLLABLES],
}

API_KEY_TEMPLATES = [
    *"AKIA«base32:16» ghp_«alnum:36» sk_live_«alnum:24» sk-«alnum:48» AIza«alnum:35»".split(),
    *"xoxb-«digit:12»-«alnum:24» eyJ«alnum:33».eyJ«alnum:60».«alnum:43»".split(),
    "-----BEGIN PRIVATE KEY-----\n«base64:64»\n«base64:64»\n«base64:64»\n-----END PRIVATE KEY-----",
]
DIGESTS = "«hex:32» «hex:40» «hex:64» «HEX:32» «HEX:40» «hex:8»-«hex:4»-«hex:4»-«hex:4»-«hex:12»".split()
RANDOM_STRINGS = "«alnum:20» «alnum:32» «base64:40» «base64:43»= «base64:86»==".split()
PASSWORDS = "«any:10» «any:16» «alnum:8» «alnum:12» «lower:7»«digit:3»".split()
PLACEHOLDERS = """YOUR_«WORD:1»_«WORD:1»_HERE <«word:1»-«word:1»> ${«WORD:1»_«WORD:1»} {{«word:1».«word:1»}} «word:2»
    «word:1».get«Word:2»() xxxxxxxxxxxxxxxxxxxxxxxx sk-XXXXXXXXXXXXXXXX 00000000000000000000 ************""".split()
NAMES_AND_NUMBERS = """«word:1»«Word:3» «Word:4»«digit:1» «word:1»_«word:1»_«word:1»_v«digit:1» «lower:9» «lower:17»
    «word:1»/«word:1»/«digit:4»/«lower:6» «lower:8»«Word:1»«lower:7» «lower:16»«digit:2» «lower:6»-«lower:7»-«digit:4»
    «digit:16» «digit:19» «digit:4»-«digit:4»-«digit:4»-«digit:4» «digit:4»-«digit:2»-«digit:2»T«digit:6»Z
    «digit:3».«digit:2».«digit:3».«digit:2» «lower:7».«digit:2»@«lower:5».org""".split()
# Prose words and identifiers that may be out of vocabulary, and source code expressions.
PROSE = """«syl:3»ing «Syl:1»«syl:3» «Syl:1»«syl:2»ing «syl:4». «syl:2»-«syl:3» «SYL:4» «Syl:1»«syl:2»es:
    «Syl:1»«syl:1»-«Syl:1»«syl:2» «syl:2»/«syl:2» («syl:3») `«syl:3»`""".split()
IDENTIFIERS = """«syl:4» «word:1»«syl:2» «syl:2»_«syl:2» _«syl:2»_«word:1» __«syl:2»__ «SYL:2»_«SYL:2» «SYL:2»_«WORD:1»
    «syl:2»«Syl:1»«syl:1» «syl:2»«Syl:1»«syl:1»«Syl:1»«syl:1»«Word:1» «Syl:1»«syl:2»«Syl:1»«syl:1»«Word:1»
    «SYL:2»«Syl:1»«syl:2»«Word:1» «syl:2»«digit:2»_«syl:2»_«word:1» «SYL:2»_«SYL:1»«digit:3»_«SYL:2»""".split()
EXPRESSIONS = """self.«syl:3» self._«word:1»_«syl:1» «syl:2».«syl:2»() _«syl:1»(«lower:1»«digit:1»«lower:2»)
    «Syl:1»«syl:1»[«lower:3» «Syl:1»«syl:2»[«Word:1»] «syl:2»[«lower:1»:«lower:1»+«digit:1»] «lower:3»(«syl:2»))
    «lower:2».«lower:4».«syl:2»( «lower:2»*«lower:3»+«digit:2»**«lower:1» %(«syl:2»)s {«syl:2»!r} «Syl:1»«syl:2»):
    «syl:2».«SYL:2» «lower:4»_«lower:3»(«lower:3») «lower:4»[«digit:1»][-«digit:1»] «digit:1».«digit:9»e-«digit:2»
    «syl:2»«Syl:1»«syl:1»)""".split()

# In a line template, § marks where the value goes.
CREDENTIAL_LINES = [
    'api_key = "§"',
    'token = "§"',
    "password: §",
    '"client_secret": "§",',
    "export «WORD:1»_SECRET_KEY=§",
    "«word:1»Token = '§';",
    "«WORD:1»_PASSWORD='§'",
    "Authorization: Bearer §",
    "https://«lower:6».org/«word:1»?access_token=§&«word:1»=1",
]
URL_LINES = ["postgres://«word:1»:§@«lower:5».local/«word:1»"]
DIGEST_LINES = [
    "commit §",
    'sha256 = "§"',
    "checksum: §",
    '"integrity": "§",',
    "«word:1»_id=§",
    'ETag: "§"',
    "«word:1»Hash = '§';",
    "§ (md5 checksum)",
]
PLAIN_LINES = [
    "§",
    "«lower:6» § «lower:4»",
    "«word:1» «word:1» §.",
    "«lower:5»: §",
    '«lower:7» = "§"',
    "| § |",
]
CODE_LINES = [
    "    «syl:2» = §",
    "    self.«syl:2» = §",
    "def «syl:2»(«syl:1»: §, «syl:2»):",
    "    «syl:2»(«syl:1», «word:1»=§, «syl:2»)",
    "    '«syl:2»': '§',",
    "# «Syl:1»«syl:1»: § «syl:2» «syl:1»",
    "    return «syl:2».§(«syl:1»)",
    "# The «word:1» «word:1» of a key, a token or a password is § here",
]
# Code that references credentials without hard-coding one.
CREDENTIAL_USAGE_LINES = [
    "    key = §",
    "    «syl:2»_token = §",
    "    «syl:2»(«syl:1», password=§, «syl:1»)",
    "    secret: §",
]
PATHS = [
    *".env config/settings.py deploy/prod.yaml src/«word:1».js web/«lower:6» «lower:3»«digit:1»".split(),
    *"tests/test_«word:1».py docs/«word:1».md examples/«word:1».sh package-lock.json".split(),
    "",
]
SAMPLE_PATHS = (
    "tests/fixtures/«word:1».json tests/test_«word:1».py examples/«word:1».sh".split()
)

# Each entry is (is_secret, value templates, line templates, path templates).
EXAMPLE_FAMILIES = [
    (True, API_KEY_TEMPLATES, CREDENTIAL_LINES + PLAIN_LINES * 2, PATHS),
    (True, DIGESTS, CREDENTIAL_LINES, PATHS),
    (True, RANDOM_STRINGS, CREDENTIAL_LINES, PATHS),
    (True, PASSWORDS, CREDENTIAL_LINES + URL_LINES * 3, PATHS[:6]),
    (True, PASSWORDS, CREDENTIAL_LINES + CREDENTIAL_USAGE_LINES, PATHS[:6]),
    (False, PASSWORDS, CREDENTIAL_LINES + URL_LINES, SAMPLE_PATHS),
    (False, PLACEHOLDERS, CREDENTIAL_LINES + URL_LINES + PLAIN_LINES, PATHS),
    (False, DIGESTS + RANDOM_STRINGS, DIGEST_LINES, PATHS),
    (False, DIGESTS, PLAIN_LINES, PATHS),
    (False, NAMES_AND_NUMBERS, PLAIN_LINES * 3 + DIGEST_LINES, PATHS),
    (
        False,
        PASSWORDS + RANDOM_STRINGS + ["0x«HEX:8»", "0x«hex:16»"],
        CODE_LINES[:-1] + PLAIN_LINES,
        PATHS,
    ),
    (False, PROSE + IDENTIFIERS + EXPRESSIONS, CODE_LINES + PLAIN_LINES, PATHS),
    (
        False,
        PROSE + IDENTIFIERS + EXPRESSIONS,
        CREDENTIAL_USAGE_LINES * 4 + CREDENTIAL_LINES,
        PATHS,
    ),
]


def generate_synthetic_findings(
    spark: SparkSession, per_family: int = 500, seed: int = 0
) -> DataFrame:
    """Generate labelled findings (`path`, `before`, `value`, `after`, `is_secret`), deterministic for a given seed."""

    def sample_one(choices: Column, *salt: Column | int) -> Column:
        hash_value = xxhash64("id", *map(lit, (seed, *salt)))
        return get(choices, pmod(hash_value, size(choices)).cast("int"))

    def to_array_literal(choices: list[str]) -> Column:
        return split(lit("\t".join(choices)), "\t")

    pools = create_map(
        *[
            entry
            for pool, choices in TOKEN_POOLS.items()
            for entry in (lit(pool), to_array_literal(choices))
        ]
    )

    def render_segment(segment: Column, i: Column) -> Column:
        pool = substring_index(segment, ":", 1)
        count = substring_index(segment, ":", -1).cast("int")
        tokens = transform(
            sequence(lit(1), count),
            lambda position: sample_one(pools[pool], i, position),
        )
        return when(i % 2 == 0, segment).otherwise(array_join(tokens, ""))

    family = array(
        *[
            struct(lit(label), *map(to_array_literal, templates))
            for label, *templates in EXAMPLE_FAMILIES
        ]
    )
    family = get(family, (col("id") % len(EXAMPLE_FAMILIES)).cast("int"))
    value, line, path = (sample_one(family[f"col{i}"], i) for i in (2, 3, 4))
    segments = split(concat_ws("§", path, line, value), "[«»]")
    df = spark.range(per_family * len(EXAMPLE_FAMILIES), numPartitions=4)
    df = with_columns_evaluated_once(
        df, parts=split(array_join(transform(segments, render_segment), ""), "§")
    )
    columns = [
        col("parts")[i].alias(name)
        for i, name in enumerate(["path", "before", "after", "value"])
    ]
    return df.select(*columns, family["col1"].alias("is_secret"))
