"""Secret detection and redaction: high-recall regexes extract candidates, and a random forest filters false positives.

The forest is trained on labelled findings and compiled into a single SQL expression, so a scan is just a projection:
it runs in the stage that reads the documents, with no shuffle and no Python UDFs.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from fleetvitals.functions.columns import with_columns_evaluated_once
from fleetvitals.llm.frames import (
    bounded_sample,
    doc_id,
    restore_columns_with_text,
    prefix_sums,
    alias_passthrough_columns,
)

MAX_TRAINING_ROWS = 50_000
PLACEHOLDER = "[SECRET]"

_PEM_LABEL_PATTERN = "[A-Z ]{0,16}(?:(?:PRIVATE|PUBLIC) KEY(?: BLOCK)?|CERTIFICATE)"
_PUBLIC_PEM_PATTERN = r"\A-----BEGIN [A-Z ]{0,16}(?:PUBLIC KEY|CERTIFICATE-)"

CANDIDATE_PATTERN = "|".join(
    [
        # A complete PEM or ASCII-armoured PGP key or certificate, including any encryption or export headers.
        rf"-----BEGIN {_PEM_LABEL_PATTERN}-----"
        r"(?:(?:\s|\\[nr]){1,32}+[A-Za-z-]{1,16}: [^\n\\]{0,200}+){0,8}"
        rf"[A-Za-z0-9+/=\\\s]++-----END {_PEM_LABEL_PATTERN}-----",
        # A password in a URL, or the quoted or unquoted value of an assignment.
        r"""(?<=[=:"' ])(?:(?<=:)[^\s:@/"']{4,}+(?=@)|(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
        r"""|(?<=[=:] ?)(?![a-z]{0,16}:?//)[^\s"',;&]{8,}+)""",
        # A long token with a digit, a case change or a cloud access key prefix, in up to three dot-separated parts.
        r"(?<![\w+-])(?=[\w+/-]{16})(?=A[KS]IA|[A-Za-z_+/-]{0,64}?(?:\d|[a-z][A-Z]))"
        r"\w[\w+/-]*+(?:\.[\w-]{10,}+){0,2}={0,2}",
    ]
)

# Prefixes of keys issued by well-known services.
ISSUER_PREFIXES = r"A[KS]IA|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|AIza|xox[abprs]-|eyJ|hf_|npm_|-----BEGIN"
# Keywords that precede credentials, and keywords that precede harmless values resembling credentials.
CREDENTIAL_WORDS = "auth bearer credential key pass pwd secret token"
HARMLESS_WORDS = "build card checksum commit digest etag hash id integrity md5 order public revision sha uuid version"
# Path substrings that indicate sample code or generated files, and those that indicate live configuration.
SAMPLE_PATH_WORDS = "doc example fixture lock mock readme sample spec test vendor"
SETTINGS_PATH_WORDS = "conf credential deploy env prod properties secret settings"
# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    access account admin api app application auth base buffer cache change check class client code config connect
    content context count create data database default delete demo dummy element entry env environ error event example
    factory fake field file filter form get group handler header here home image index info input insert item key
    line list load local log main manager message method mode model name none null number object option output page
    parser pass password path placeholder process project property provider public query read redacted remove replace
    request resource response result sample secret server service session set setting source state store stream string
    system table test text the this time todo token type update user util value version view word write your
"""

_SYLLABLE_PATTERN = "[A-Z]?[b-df-hj-np-tv-z]{0,2}[aeiouy]{1,2}[b-df-hj-np-tv-z]{0,2}"
_CONTEXT_CHARS = 40
_FINDING_COLUMNS = ["path", "before", "value", "after"]


class Forest(NamedTuple):
    """Decision trees compiled to SQL expressions over a `features` array. Each returns 1 for a secret, otherwise 0."""

    trees: list[str]

    @classmethod
    def of(cls, model: RandomForestClassificationModel) -> "Forest":
        return cls(
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in model.trees
            ]
        )

    def votes(self, features_column: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in `features_column`."""
        vote_fraction = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return expr(f"transform({features_column}, features -> {vote_fraction})")


def train_forest(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 15,
    max_depth: int = 9,
) -> Forest:
    """Train a random forest on a hash-based sample of at most `max_rows` distinct findings.

    `findings` has the `path`, `before`, `value` and `after` columns from `extract_secret_candidates`, plus a boolean
    `is_secret` label. Rows without a value or label are dropped, and other nulls become empty strings. With no
    training rows there are no known false positives, so the model classifies every candidate as a secret.
    """
    labelled = (
        findings.select(*_FINDING_COLUMNS, "is_secret")
        .where("is_secret IS NOT NULL AND value != ''")
        .fillna("")
        .distinct()
    )
    if not (row_count := labelled.count()):
        return Forest(["1"])
    sample = bounded_sample(
        labelled, struct(*labelled.columns), max_rows, row_count
    ).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=1
    )
    return Forest.of(classifier.fit(build_labelled_features(sample)))


def build_labelled_features(findings: DataFrame) -> DataFrame:
    """Convert findings to MLlib's input format: a `features` vector and a `label`."""
    features = array_to_vector(_extract_features(struct(*_FINDING_COLUMNS)))
    return findings.select(
        features.alias("features"), col("is_secret").cast("double").alias("label")
    )


def extract_secret_candidates(
    docs: DataFrame, path_column: str = "source"
) -> DataFrame:
    """Return one row per candidate for labelling, with `doc_id`, `path`, `before`, `value` and `after`."""
    return _with_candidates(docs, path_column).select("doc_id", inline("candidates"))


def scan_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Scan each row's `text` and return `doc_id`, `n_candidates`, the detected `secrets` and the `redacted` text.

    A candidate is a secret if its `score` (the fraction of tree votes) exceeds `threshold`. Its zero-based `start` and
    its `length` are in code points. PEM or PGP public keys and certificates always score 0, regardless of entropy.

    Null text has no candidates and stays null, and very long text is scanned in full. A null path or missing path
    column is treated as an empty string. Null ids and duplicate rows pass through, other columns are ignored, and
    empty input returns no rows.
    """
    segment_lengths = transform(
        "candidates",
        lambda candidate, i: F.length(get("gaps", i)) + F.length(candidate.value),
    )

    def build_span(end: Column, i: Column) -> Column:
        length = F.length(get("candidates", i).value)
        return struct(
            (end - length).alias("start"),
            length.alias("length"),
            get("scores", i).alias("score"),
        )

    return _with_scores(docs, forest, path_column).select(
        "doc_id",
        size("candidates").alias("n_candidates"),
        F.filter(
            transform(prefix_sums(segment_lengths), build_span),
            lambda span: span.score > threshold,
        ).alias("secrets"),
        _redact_text(threshold).alias("redacted"),
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path_column: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Replace each secret that `scan_secrets` detects with a placeholder, preserving all rows and columns."""
    df = with_columns_evaluated_once(
        _with_scores(docs, forest, path_column), redacted=_redact_text(threshold)
    )
    return df.select(*restore_columns_with_text(docs, col("redacted")))


def _with_candidates(docs: DataFrame, path_column: str) -> DataFrame:
    """Add each document's `candidates` and its `gaps`, the unmatched text before, between and after them."""
    path = coalesce(path_column, lit("")) if path_column in docs.columns else lit("")
    df = docs.select(
        *alias_passthrough_columns(docs), doc_id(), "text", path.alias("path")
    )
    text = col("text")
    df = with_columns_evaluated_once(
        df,
        values=regexp_extract_all(coalesce(text, lit("")), lit(CANDIDATE_PATTERN), 0),
    )
    df = with_columns_evaluated_once(
        df,
        gaps=when(size("values") > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        ),
    )

    def add_context(value: Column, i: Column) -> Column:
        before = substring_index(right(get("gaps", i), lit(_CONTEXT_CHARS)), "\n", -1)
        after = substring_index(left(get("gaps", i + 1), lit(_CONTEXT_CHARS)), "\n", 1)
        return struct(
            "path", before.alias("before"), value.alias("value"), after.alias("after")
        )

    return with_columns_evaluated_once(df, candidates=transform("values", add_context))


def _with_scores(docs: DataFrame, forest: Forest, path_column: str) -> DataFrame:
    def score(value: Column, votes: Column) -> Column:
        return when(value.rlike(_PUBLIC_PEM_PATTERN), 0.0).otherwise(votes)

    df = _with_candidates(docs, path_column).withColumn(
        "feature_lists", transform("candidates", _extract_features)
    )
    return with_columns_evaluated_once(
        df, scores=zip_with("values", forest.votes("feature_lists"), score)
    )


def _redact_text(threshold: float) -> Column:
    def append_value_or_placeholder(gap: Column, i: Column) -> Column:
        return concat_ws(
            "",
            gap,
            when(get("scores", i) > threshold, PLACEHOLDER).otherwise(get("values", i)),
        )

    return when(
        col("text").isNotNull(),
        array_join(transform("gaps", append_value_or_placeholder), ""),
    )


def _build_keyword_pattern(keywords: str) -> str:
    """Build a case-insensitive regex that matches any of the keywords, preferring the longest."""
    return f"(?i:{'|'.join(sorted(keywords.split(), key=len, reverse=True))})"


def _extract_features(candidate: Column) -> Column:
    value = candidate.value
    before = candidate.before
    length = F.length(candidate.value)

    def matches_per_char(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def is_assigned_to(keywords: str) -> Column:
        return before.rlike(
            rf"""{_build_keyword_pattern(keywords)}\w{{0,8}}["'\]]{{0,2}}\s*[=:]\W*$"""
        )

    def contains_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(
            rf"(?<!\p{{L}}){_build_keyword_pattern(keywords)}(?i:word|s)?(?!\p{{L}})"
        )

    transition_patterns = [
        "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+",
        r"(.)(?=\1)",
        r"\d(?=[A-Za-z])",
        "[a-z](?=[A-Z])",
    ]
    features = [
        length,
        *map(matches_per_char, transition_patterns),
        *map(
            matches_per_char,
            ["[0-9]", "[0-9A-Fa-f]", "[A-Z]", "[^A-Za-z0-9]", r"[^\w+/=-]"],
        ),
        1
        - F.length(regexp_replace(value, _build_keyword_pattern(DICTIONARY), ""))
        / length,
        1 - F.length(regexp_replace(value, _SYLLABLE_PATTERN, "")) / length,
        value.rlike(rf"\A(?:{ISSUER_PREFIXES})"),
        value.rlike(r"[.()\[\]{}<>]"),
        before.rlike(r"://[^/\s]*:$") & candidate.after.startswith("@"),
        before.rlike("[\"']$"),
        *(
            candidate.path.rlike(_build_keyword_pattern(keywords))
            for keywords in (SAMPLE_PATH_WORDS, SETTINGS_PATH_WORDS)
        ),
        *map(is_assigned_to, (CREDENTIAL_WORDS, HARMLESS_WORDS)),
        *(
            contains_keyword(before, keywords)
            for keywords in (CREDENTIAL_WORDS, HARMLESS_WORDS)
        ),
        contains_keyword(candidate.after, HARMLESS_WORDS),
    ]
    return array(*[feature.cast("double") for feature in features])


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Compile the next subtree of a `toDebugString` dump to SQL.

    A subtree is either `Predict: C`, or `If (feature N <= T)` followed by a subtree, `Else` and another subtree.
    """
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return str(int(float(tokens[1])))
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {right_sql})"
