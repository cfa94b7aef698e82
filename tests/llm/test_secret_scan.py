"""All credentials in this file are synthetic test data."""

import hashlib
import re
import sysconfig
from base64 import b32encode, b64encode
from collections import Counter
from pathlib import Path

import pyspark
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col, concat, when

from fleetvitals.llm.queries import document_secrets
from fleetvitals.llm.secret_examples import generate_synthetic_findings
from fleetvitals.llm.secret_scan import (
    Forest,
    build_labelled_features,
    redact_secrets,
    scan_secrets,
    extract_secret_candidates,
    train_forest,
)

SCHEMA = "doc_id long, source string, text string"
HEX = hashlib.sha1(b"made up").hexdigest()
BASE64 = b64encode(hashlib.sha384(b"made up").digest()).decode()
ALNUM = re.sub(r"\W", "", BASE64)

SECRETS = [
    ('so 😀 token = "{}" and on', HEX),
    ("use {} to log in", "AKIA" + b32encode(HEX[:10].encode()).decode()),
    ("{}", "ghp_" + ALNUM[:36]),
    ("export AWS_SECRET_ACCESS_KEY={}\nnext", BASE64[:40]),
    ("db: mysql://app:{}@db.example/shop", ALNUM[:12]),
    ("password: {}", "k7#Qz!2vLp9$"),
    (
        "key:\n{}\n",
        f"-----BEGIN RSA PRIVATE KEY-----\n{BASE64}\n{BASE64}\n-----END RSA PRIVATE KEY-----",
    ),
]
HARMLESS = [
    f"fixed in commit {HEX} last week",
    f'sha1 = "{HEX}"',
    'api_key = "YOUR_API_KEY_HERE"',
    "password: ${DATABASE_PASSWORD}",
    "call getDefaultRequestHandlerFactory twice",
    "order 4915100405443890 has shipped",
    "Donaudampfschifffahrtsgesellschaft: Kapitänsmütze",
    "see https://example.org/docs/2024/getting-started",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def test_detects_secrets_without_false_positives(table, forest):
    texts = [template.format(value) for template, value in SECRETS] + HARMLESS
    docs = table(SCHEMA, [(n, "src/app.py", text) for n, text in enumerate(texts)])
    rows = sorted(scan_secrets(docs, forest).collect())
    assert [row.redacted for row in rows] == [
        template.format("[SECRET]") for template, _ in SECRETS
    ] + HARMLESS
    detected = [
        text[start : start + length]
        for text, row in zip(texts, rows)
        for start, length, _ in row.secrets
    ]
    assert detected == [value for _, value in SECRETS]


def test_fully_redacts_private_keys_with_headers_and_preserves_public_keys(
    table, forest
):
    def build_pem_block(label: str, *headers: str) -> str:
        body = [
            b64encode(hashlib.sha384(bytes([i])).digest()).decode() for i in range(25)
        ]
        return "\n".join(
            [f"-----BEGIN {label}-----", *headers, "", *body, f"-----END {label}-----"]
        )

    rsa_key = build_pem_block(
        "RSA PRIVATE KEY",
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{HEX[:32].upper()}",
    )
    pgp_key = build_pem_block("PGP PRIVATE KEY BLOCK", "Version: 2", "Comment: made up")
    private_keys = [
        key.replace("\n", newline)
        for key in (rsa_key, pgp_key)
        for newline in ("\n", "\r\n", "\n    ", "\\n")
    ]
    public_blocks = "\n".join(
        map(build_pem_block, ["PUBLIC KEY", "CERTIFICATE", "PGP PUBLIC KEY BLOCK"])
    )
    docs = table(
        SCHEMA,
        [
            (n, "web/page", f"see\n{key}\nabove")
            for n, key in enumerate([*private_keys, public_blocks])
        ],
    )
    redacted = [row.redacted for row in sorted(scan_secrets(docs, forest).collect())]
    assert redacted == ["see\n[SECRET]\nabove"] * len(private_keys) + [
        f"see\n{public_blocks}\nabove"
    ]


def test_held_out_recall_and_precision(spark, forest):
    text_col = concat("before", "value", "after").alias("text")
    docs = generate_synthetic_findings(spark, per_family=200, seed=1).select(
        col("is_secret").alias("doc_id"), "path", text_col
    )
    confusion_matrix = Counter(
        (row.doc_id, bool(row.secrets))
        for row in scan_secrets(docs, forest, "path").collect()
    )
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    ), confusion_matrix
    assert confusion_matrix[1, True] >= 0.95 * (
        confusion_matrix[1, True] + confusion_matrix[0, True]
    ), confusion_matrix


def test_detects_injected_secrets_in_real_code_with_few_false_positives(table, forest):
    source_dirs = [
        Path(sysconfig.get_path("stdlib")),
        Path(pyspark.__file__).parent / "sql",
    ]
    sources = [
        file.read_text(encoding="utf-8")
        for source_dir in source_dirs
        for file in source_dir.glob("*.py")
    ]
    injected_secrets = "".join(
        f"\n{template.format(value)}\n" for template, value in SECRETS
    )
    rows = [
        (n, "src/app.py", text + injected_secrets) for n, text in enumerate(sources)
    ]
    results = sorted(
        scan_secrets(table(SCHEMA, rows), forest).drop("redacted").collect()
    )
    detected = Counter(
        text[start : start + length]
        for (*_, text), row in zip(rows, results)
        for start, length, _ in row.secrets
    )
    assert [detected.pop(value, 0) for _, value in SECRETS] == [len(rows)] * len(
        SECRETS
    )
    assert detected.total() < 0.001 * sum(row.n_candidates for row in results), detected


def test_sql_tree_predictions_match_mllib(spark):
    train_df, test_df = (
        build_labelled_features(generate_synthetic_findings(spark, 40, seed))
        for seed in (2, 3)
    )
    model = RandomForestClassifier(numTrees=3, maxDepth=9, seed=1).fit(train_df)
    features_df = test_df.withColumn("lists", array(vector_to_array("features")))
    votes = [Forest([tree]).votes("lists")[0] for tree in Forest.of(model).trees]
    trees = model.trees
    predictions = features_df.select("features", *votes).collect()
    assert [list(row[1:]) for row in predictions] == [
        [tree.predict(row.features) for tree in trees] for row in predictions
    ]


def test_forest_trains_on_labelled_candidates(table):
    docs = table(
        SCHEMA,
        [
            (n, ["app.py", "tests/a.py"][n % 2], f"token = '{HEX}{n}'")
            for n in range(60)
        ],
    )
    labelled_df = extract_secret_candidates(docs).withColumn(
        "is_secret", when(col("doc_id") > 9, col("path") == "app.py")
    )
    flagged_df = scan_secrets(docs, train_forest(labelled_df, max_rows=40)).where(
        "size(secrets) = 1"
    )
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(range(0, 60, 2))


def test_redaction_handles_edge_case_rows_and_preserves_columns(table, forest):
    line = f'token = "{HEX}"\n'
    redacted_line = 'token = "[SECRET]"\n'
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, line, redacted_line),
        (3, line, redacted_line),
        (3, line, redacted_line),
    ]
    cases += [
        (4, line * 3000, redacted_line * 3000),
        (5, "a" * 10**6, "a" * 10**6),
        (6, "a/" * 10**5, "a/" * 10**5),
    ]
    docs = table(
        f"{SCHEMA}, n_chars long",
        [(doc_id, None, text, 0) for doc_id, text, _ in cases],
    )
    redacted_df = redact_secrets(docs, forest)
    assert redacted_df.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, row.text, row.n_chars, row.gaps) for row in redacted_df.collect()
    ) == Counter(
        (doc_id, text, None if text is None else len(text), "gaps")
        for doc_id, _, text in cases
    )


def test_handles_empty_inputs(spark, table, forest):
    assert scan_secrets(table(SCHEMA, []), forest).count() == 0
    untrained_forest = train_forest(generate_synthetic_findings(spark, per_family=0))
    assert (
        scan_secrets(table(SCHEMA, [(1, "", f"commit {HEX}")]), untrained_forest)
        .first()
        .redacted
        == "commit [SECRET]"
    )


def test_query_detects_sample_tokens_without_udf_or_shuffle(
    spark, sample_dir, sample_rows
):
    result_df = document_secrets(spark, str(sample_dir))
    token_pattern = re.compile('token = "[0-9a-f]{40}"')
    expected = {
        doc["doc_id"]: len(token_pattern.findall(doc["text"]))
        for doc in sample_rows("documents")
    }
    assert {row.doc_id: row.n_secrets for row in result_df.collect()} == expected
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "UDF", "Exchange"))
