"""Credential detection and redaction using Spark built-in functions; no Python runs on the executors.

A permissive regex extracts candidates, and a random forest trained on labelled findings filters out false
positives such as checksums, identifiers and placeholders. The forest is compiled to a SQL expression and
evaluated per row, so neither scanning nor redaction requires a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.model_files import load_model_fields, save_model_fields
from shelfcast.workspace import new_scratch_path

THRESHOLD = 0.5
REDACTED = "<REDACTED>"
CONTEXT_CHARS = 48

# Match a private key from its BEGIN line to its END line, including any headers, escapes and quoting, provided
# that a long base64 run appears near the start. A truncated key ends at its last long base64 run.
_KEY_BEGIN, _KEY_END = (
    rf"-----{marker} [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)
_NON_DELIMITER_CHAR = r"(?:[^-]|-(?!----))"
_LINE_BREAK = r"""(?:[\s"',>#]|\\++[nrt]|\+(?=\s))*+"""
_COMPLETE_KEY = rf"(?={_NON_DELIMITER_CHAR}{{0,300}}?[A-Za-z0-9+/\\]{{40}}){_NON_DELIMITER_CHAR}*+{_KEY_END}"
_TRUNCATED_KEY = rf"(?:{_LINE_BREAK}[\w-]++: [^\n\\]*+)*+(?:{_LINE_BREAK}(?:[A-Za-z0-9+/=]|\\/){{32,}}+)++"
_NOT_KEY_HEADER = "(?!-----BEGIN )"
_URL_PASSWORD = r"(?<=:)(?<=://[\w.%-]{1,40}:)[^\s/@:]{3,}+(?=@)"
# Skip a value that is itself a URL with a password or a credential assignment, so the inner value matches instead.
_NESTED_CREDENTIAL = r"[\w+.:-]{1,40}://[\w.%-]{1,40}:[^\s/@:]{3,}+@|[\w-]{0,40}(?i:token|secret|password|key)=[^\s=]"
_VALUE_LOOKBEHIND = r"""(?:(?<=[=:] {0,2}["']?)|(?<=password is )(?=\S{0,40}\d))"""
_ASSIGNED_VALUE = rf"""{_VALUE_LOOKBEHIND}(?![=:]|//|{_NESTED_CREDENTIAL})(?:{_NOT_KEY_HEADER}[^\s"',;&]){{6,}}+"""
_RANDOM_TOKEN_LOOKAHEAD = r"(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{20}))"
_LONG_TOKEN = rf"{_RANDOM_TOKEN_LOOKAHEAD}(?:{_NOT_KEY_HEADER}[\w+/-])++(?:\.[\w-]{{8,}}+){{0,2}}={{0,2}}"
CANDIDATE_PATTERN = rf"{_KEY_BEGIN}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})|(?<![\w+/-])(?:{_URL_PASSWORD}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

# Words that are common in identifiers, paths and placeholders but unlikely in random strings.
DICTIONARY = tuple("""
    access account admin api application auth base bearer build cache change class client code config connection
    content context controller create data default demo dummy enter env error example factory false field file form
    from get handler here home http image index info insert item key lib list load local login main manager message
    model name new none null number object pass password path placeholder private project provider public read
    redacted replace report request required response result sample secret server service session set settings some
    source src store string system test text the this todo token true type update user util value version word your
    """.split())
# Context keywords that indicate a credential, a benign look-alike, or a placeholder value.
_SECRET_KEYWORDS = "secret|token|passw|pwd|credential|auth|bearer|authorization: basic|api.?key|access.?key|private.?key|signing.?key"
_BENIGN_KEYWORDS = r"sha|md5|hash|digest|checksum|commit|revision|etag|uuid|integrity|version|public|(?:\b|_)id\b"
_PLACEHOLDER_KEYWORDS = "example|sample|dummy|fake|placeholder"
# Publicly documented key and token prefixes of widely used services.
_PROVIDER_PREFIXES = "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"
_CONFIG_PATHS = r"\.env|config|settings|secret|credential|deploy|\.pem"
_LOW_RISK_PATHS = r"test|fixture|example|docs?/|\.md$|lock"


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build the feature array for a struct of ``candidate``, its ``before`` and ``after`` context, and ``path``."""
    candidate = finding["candidate"]
    path = F.lower(finding["path"])
    length = F.length(finding["candidate"])
    before = F.lower(
        F.substring_index(F.right(finding["before"], F.lit(CONTEXT_CHARS)), "\n", -1)
    )
    after = F.lower(
        F.substring_index(F.left(finding["after"], F.lit(CONTEXT_CHARS)), "\n", 1)
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def normalize_by_length(count: Column) -> Column:
        return count / F.greatest(length, F.lit(1))

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?:{keywords})[\w.-]*(?: is)?\W*$")

    features = {
        "length": length,
        "class_transitions": normalize_by_length(
            F.regexp_count(candidate, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
        ),
        "same_character_transitions": normalize_by_length(
            F.regexp_count(candidate, F.lit(r"(.)(?=\1)"))
        ),
        "digit_share": normalize_by_length(F.regexp_count(candidate, F.lit("[0-9]"))),
        "separator_share": normalize_by_length(
            F.regexp_count(candidate, F.lit("[^A-Za-z0-9]"))
        ),
        "dictionary_coverage": normalize_by_length(
            length
            - F.length(F.regexp_replace(F.lower(candidate), dictionary_pattern, ""))
        ),
        "issued_prefix": candidate.rlike(_PROVIDER_PREFIXES),
        "key_block": candidate.startswith("-----BEGIN"),
        "settings_path": path.rlike(_CONFIG_PATHS),
        "throwaway_path": path.rlike(_LOW_RISK_PATHS),
        "named_as_secret": is_preceded_by(_SECRET_KEYWORDS)
        | (before.contains("://") & after.startswith("@")),
        "named_as_harmless": is_preceded_by(_BENIGN_KEYWORDS),
        "assigned": before.rlike(r"""[=:] *["']?$"""),
        "disowned": F.concat_ws(" ", before, after).rlike(
            rf"(?<![a-z.@])(?:{_PLACEHOLDER_KEYWORDS})(?!\.?[a-z])"
        ),
    }
    return F.array(*(value.cast("double") for value in features.values()))


def build_training_vectors(
    findings: DataFrame, dictionary: Sequence[str], max_findings: int
) -> DataFrame:
    """Return ``features`` and ``label`` for at most ``max_findings`` findings, sampled and ordered by hash."""
    fields = [
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("candidate", "before", "after", "path")
    ]
    labelled_df = findings.select(
        F.struct(*fields).alias("finding"), F.col("label").cast("double")
    )
    sample_df = (
        labelled_df.filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("finding", "label"))
        .limit(max_findings)
    )
    return sample_df.select(
        array_to_vector(_extract_features(F.col("finding"), dictionary)).alias(
            "features"
        ),
        "label",
    )


def forest_to_sql(spark: SparkSession, forest: RandomForestRegressionModel) -> str:
    """Compile a forest to a SQL expression that averages its trees over an array ``x``, using MLlib's saved nodes."""
    model_path = new_scratch_path(spark, "forest")
    forest.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.prediction}D"
        split_condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]}D"
        return f"IF({split_condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return f"({' + '.join(node_to_sql(tree_id, 0) for tree_id in range(forest.getNumTrees))}) / {forest.getNumTrees}"


def _concat_pair(left: Column, right: Column) -> Column:
    return F.concat(left, right)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an array in a logarithmic number of passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), F.pow(2, exponent).cast("int")), sums
        )
        return F.zip_with(sums, F.slice(shifted, 1, F.size(sums)), lambda x, y: x + y)

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted,
    )


@dataclass(frozen=True)
class SecretScanner:
    """A secret classifier: a random forest compiled to SQL and the dictionary used to compute its features."""

    forest: str
    dictionary: tuple[str, ...] = DICTIONARY

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        max_findings: int = 50_000,
        n_trees: int = 16,
        max_depth: int = 9,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> "SecretScanner":
        """Train on at most ``max_findings`` rows of ``candidate``, ``before``, ``after``, ``path`` and ``label``.

        The label is 1 for a real secret and 0 for a false positive; manually labelled ``scan`` output is valid
        input. With no labelled rows, every candidate is classified as a secret.
        """
        training_df = build_training_vectors(
            findings, dictionary, max_findings
        ).persist()
        # With 0/1 labels, variance ranks splits the same way as Gini impurity, and each leaf predicts a probability.
        regressor = RandomForestRegressor(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=0
        )
        regressor.setFeatureSubsetStrategy("0.5")
        sql = (
            "1D"
            if training_df.isEmpty()
            else forest_to_sql(findings.sparkSession, regressor.fit(training_df))
        )
        training_df.unpersist()
        return cls(sql, tuple(dictionary))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SecretScanner":
        """Load a scanner written by ``save``. Spark executes the stored forest as SQL, so the file must be trusted."""
        fields = load_model_fields(spark, path, cls)
        return cls(fields["forest"], tuple(fields["dictionary"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scanner as one JSON file."""
        save_model_fields(spark, path, type(self), **vars(self))

    def _scored(self, docs: DataFrame, path: str | None) -> DataFrame:
        """Return each input ``row`` with its ``findings`` and their ``scores``, both null if it has no candidates."""
        path_col = (
            F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
        )
        candidates = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
        candidates_df = docs.select(
            F.struct("*").alias("row"),
            path_col.alias("path"),
            candidates.alias("candidates"),
        )
        n_candidates = F.size("candidates")
        leading_gaps = F.slice("gaps", 1, n_candidates)
        # A secret's keyword may itself be a candidate, so the preceding context includes the previous candidate.
        previous_context = F.array_prepend(
            F.zip_with(leading_gaps, "candidates", _concat_pair), ""
        )
        findings = F.arrays_zip(
            F.col("candidates").alias("candidate"),
            leading_gaps.alias("gap"),
            F.zip_with(
                F.slice(previous_context, 1, n_candidates), leading_gaps, _concat_pair
            ).alias("before"),
            F.slice("gaps", 2, n_candidates).alias("after"),
            F.array_repeat("path", n_candidates).alias("path"),
        )
        return (
            candidates_df.withColumn(
                "gaps", F.when(n_candidates > 0, F.split("row.text", CANDIDATE_PATTERN))
            )
            .select("row", findings.alias("findings"))
            .withColumn(
                "features",
                F.transform(
                    "findings",
                    lambda finding: _extract_features(finding, self.dictionary),
                ),
            )
            .select(
                "row",
                "findings",
                F.expr(f"transform(features, x -> {self.forest})").alias("scores"),
            )
        )

    def scan(
        self, docs: DataFrame, path: str | None = None, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return one row per candidate, with the input columns for ``fit``, a ``score`` and an ``is_secret`` flag.

        ``doc_id`` and the zero-based character offset ``start`` locate the candidate. ``path`` names the source
        path column; a null path is treated as empty. Null and empty texts produce no rows, and duplicate rows
        produce duplicate findings. Other columns are ignored, and empty input returns no rows.
        """
        segment_lengths = F.transform(
            "findings",
            lambda finding: F.length(finding["gap"]) + F.length(finding["candidate"]),
        )
        offsets_df = self._scored(docs, path).withColumn(
            "ends", _prefix_sums(segment_lengths)
        )
        exploded_df = offsets_df.select(
            "row.doc_id", F.inline(F.arrays_zip("findings", "scores", "ends"))
        )
        return exploded_df.select(
            "doc_id",
            (F.col("ends") - F.length("findings.candidate")).alias("start"),
            "findings.candidate",
            F.right("findings.before", F.lit(CONTEXT_CHARS)).alias("before"),
            F.left("findings.after", F.lit(CONTEXT_CHARS)).alias("after"),
            "findings.path",
            F.col("scores").alias("score"),
            (F.col("scores") >= threshold).alias("is_secret"),
        )

    def redact(
        self, docs: DataFrame, path: str | None = None, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``REDACTED``, keeping all rows and columns. Null text stays null."""

        def redact_segment(finding: Column, score: Column) -> Column:
            return F.concat(
                F.when(score >= threshold, REDACTED).otherwise(finding["candidate"]),
                finding["after"],
            )

        redacted_text = F.concat(
            F.get("findings", 0)["gap"],
            F.array_join(F.zip_with("findings", "scores", redact_segment), ""),
        )
        row = F.col("row").withField("text", F.coalesce(redacted_text, "row.text"))
        return self._scored(docs, path).select(row.alias("row")).select("row.*")
