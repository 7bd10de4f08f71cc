"""Synthetic labelled findings for bootstrapping a secret scanner until a team has its own training data.

Every value is generated from the hash of a row number; none is or was a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.secret_scan import DICTIONARY

_SECRET_NAMES = "token TOKEN api_key apiKey secret client_secret password DB_PASSWORD pwd auth access_key".split()
_BENIGN_NAMES = "sha256 md5 checksum commit revision etag request_id id uuid integrity public_key".split()
_NEUTRAL_NAMES = "name value data title Note handler target colour".split()
_ASSIGNMENT_OPERATORS = [' = "', " = '", "=", '="', ": ", '": "', " = "]
_PROSE_PREFIXES = [
    "",
    "and so the ",
    "see ",
    "it was sent with ",
    "(",
    "the token was lost, and later ",
]
_INLINE_SECRET_PREFIXES = [
    "Authorization: Bearer ",
    "my password is ",
    "use the token ",
]
_SUFFIXES = ["", '"', '",', "' and then", " for the account", ";"]
_PLACEHOLDER_SUFFIXES = ['"  # example only', '" (dummy value)', " is a placeholder"]
_PROVIDER_PREFIXES = "AIza ghp_ gho_ github_pat_ glpat- xoxb- sk_live_ sk- eyJ".split()
_PLACEHOLDERS = "YOUR_API_KEY_HERE <your-token> ${SECRET} changeme password os.environ[ get_token() <REDACTED>".split()
_PRIVATE_KEY_HEADERS = [
    "-----BEGIN PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n",
    "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 2\n",
]
_CONFIG_PATHS = [".env", "config/settings.yml", "deploy/values.yaml"]
_LOW_RISK_PATHS = ["tests/test_login.py", "docs/setup.md", "package-lock.json"]
_NEUTRAL_PATHS = ["", "", "web", "src/app.py"]


def _seeded_randint(salt: str, upper_bound: int) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)`` that depends only on the row id and ``salt``."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), upper_bound).cast("int")


def _seeded_choice(salt: str, *choices: str | Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), _seeded_randint(salt, len(choices)))


def _assignment_prefix(names: Sequence[str]) -> Column:
    return F.concat("prose", _seeded_choice("name", *names), "operator")


def generate_synthetic_findings(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``candidate``, ``before``, ``after``, ``path`` and ``label`` for secrets and common false positives."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    length = 16 + _seeded_randint("length", 49)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 76)
    vocabulary = F.split(F.lit(" ".join(DICTIONARY)), " ")
    words = [
        F.get(vocabulary, _seeded_randint(f"word {index}", len(DICTIONARY)))
        for index in range(4)
    ]
    # Map hex digits to common letters to simulate an out-of-vocabulary word.
    rare_word = F.left(
        F.translate(digest, "0123456789abcdef", "aeioutnrshldcmea"),
        6 + _seeded_randint("letters", 18),
    )
    base_df = spark.range(count, numPartitions=1).withColumns(
        {
            "hex": F.left(
                _seeded_choice("case", digest, digest, F.upper(digest)), length
            ),
            "base64": F.left(
                _seeded_choice("alphabet", base64, F.translate(base64, "+/", "xQ")),
                length,
            ),
            "digits": F.left(
                F.regexp_replace(digest, "[a-f]", ""), 6 + _seeded_randint("digits", 14)
            ),
            "uuid": F.regexp_replace(
                digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
            "words": F.slice(F.array(*words), 1, 2 + _seeded_randint("words", 3)),
            "rare_word": rare_word,
            "prose": _seeded_choice("prose", *_PROSE_PREFIXES),
            "operator": _seeded_choice("operator", *_ASSIGNMENT_OPERATORS),
        }
    )
    digit_suffix = F.left("digits", F.lit(3))
    hex_token = F.col("hex")
    base64_token = F.col("base64")
    fragments_df = base_df.withColumns(
        {
            "random": _seeded_choice(
                "random",
                hex_token,
                hex_token,
                base64_token,
                base64_token,
                F.col("uuid"),
            ),
            "issued": _seeded_choice(
                "issued",
                *[F.concat(_seeded_choice("issuer", *_PROVIDER_PREFIXES), base64_token)]
                * 4,
                F.concat(F.lit("AKIA"), F.upper(F.left(base64_token, F.lit(16)))),
            ),
            "key_block": F.concat(
                _seeded_choice("opening", *_PRIVATE_KEY_HEADERS),
                F.repeat(
                    F.concat(
                        _seeded_choice("break", "\n", "\\n", "\n    "), base64_token
                    ),
                    1 + _seeded_randint("lines", 20),
                ),
            ),
            "password": _seeded_choice(
                "password",
                F.concat(
                    F.initcap(F.left("rare_word", F.lit(7))),
                    digit_suffix,
                    _seeded_choice("mark", "", "!", "#x"),
                ),
                F.left(base64_token, 8 + _seeded_randint("short", 8)),
            ),
            "identifier": _seeded_choice(
                "identifier",
                F.concat(
                    F.array_join("words", "_"), _seeded_choice("suffix", "", "_v2")
                ),
                F.concat(
                    F.array_join(F.transform("words", F.initcap), ""),
                    _seeded_choice("suffix", "", "2"),
                ),
                F.concat_ws("/", "words", digit_suffix),
                _seeded_choice("case", F.col("rare_word"), F.upper("rare_word")),
            ),
            "placeholder": _seeded_choice(
                "placeholder",
                *_PLACEHOLDERS,
                *(F.repeat(F.lit(mask), length) for mask in "xX*0"),
            ),
            "as_secret": _seeded_choice(
                "spoken",
                *[_assignment_prefix(_SECRET_NAMES)] * 4,
                _seeded_choice("phrase", *_INLINE_SECRET_PREFIXES),
            ),
            "as_harmless": _assignment_prefix(_BENIGN_NAMES),
            "as_other": _assignment_prefix(_NEUTRAL_NAMES),
            "ending": _seeded_choice("ending", *_SUFFIXES),
            "disclaimer": _seeded_choice("ending", *_PLACEHOLDER_SUFFIXES),
            "any_path": _seeded_choice(
                "path", *_CONFIG_PATHS, *_LOW_RISK_PATHS, *_NEUTRAL_PATHS
            ),
            "live_path": _seeded_choice("path", *_CONFIG_PATHS, *_NEUTRAL_PATHS),
            "settings_path": _seeded_choice("path", *_CONFIG_PATHS),
            "throwaway_path": _seeded_choice("path", *_LOW_RISK_PATHS),
        }
    )
    # Each scenario lists the fragments_df columns to use for candidate, before, after and path, then the label.
    scenarios = [
        ("random", "as_secret", "ending", "any_path", 1),
        ("hex", "as_secret", "ending", "live_path", 1),
        ("password", "as_secret", "ending", "live_path", 1),
        ("base64", "as_other", "ending", "settings_path", 1),
        ("issued", "as_secret", "ending", "any_path", 1),
        ("issued", "as_other", "ending", "any_path", 1),
        ("issued", "prose", "ending", "any_path", 1),
        ("key_block", "prose", "ending", "any_path", 1),
        ("key_block", "as_harmless", "disclaimer", "any_path", 1),
        ("random", "as_harmless", "ending", "any_path", 0),
        ("random", "prose", "ending", "any_path", 0),
        ("random", "as_other", "ending", "throwaway_path", 0),
        ("random", "as_secret", "disclaimer", "throwaway_path", 0),
        ("password", "as_other", "ending", "any_path", 0),
        ("placeholder", "as_secret", "ending", "any_path", 0),
        ("identifier", "as_secret", "ending", "any_path", 0),
        ("identifier", "as_other", "ending", "any_path", 0),
        ("identifier", "prose", "ending", "any_path", 0),
        ("digits", "as_other", "ending", "any_path", 0),
        ("digits", "prose", "ending", "any_path", 0),
    ]
    finding_schema = (
        "struct<candidate string, before string, after string, path string, label int>"
    )
    findings = (
        F.struct(*columns, F.lit(label)).cast(finding_schema)
        for *columns, label in scenarios
    )
    return fragments_df.select(
        _seeded_choice("situation", *findings).alias("finding")
    ).select("finding.*")
