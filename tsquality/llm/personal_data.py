"""Pseudonymize PII and secrets in text by replacing them with consistent surrogates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsquality.llm.documents import AliasedTable
from tsquality.llm.person_names import FEMALE_TITLES, MALE_TITLES, SCRIPTS, TITLES
from tsquality.llm.surrogates import assign_surrogates
from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

# Thai, Lao, Japanese, Chinese and Korean characters, which can be adjacent to a value without being part of it.
_UNSPACED_SCRIPT_RANGES = r"ก-໿ぁ-힣"
_ALNUM = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_START, _END = f"(?<!{_ALNUM})", f"(?!{_ALNUM})"

_EMAIL_LOCAL_PART = (
    rf"(?:{_ALNUM}[{_ALNUM}._%+-]{{0,63}}+|[{_UNSPACED_SCRIPT_RANGES}]{{1,64}}+)"
)
_TOP_LEVEL_DOMAIN = rf"(?:[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]{{2,24}}|[{_UNSPACED_SCRIPT_RANGES}]{{2}})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk-"

# PII kinds detected by format, in order of precedence. Card check digits are not validated,
# since a mistyped number still leaks most of the real one.
_PII_PATTERNS = {
    "email": rf"{_EMAIL_LOCAL_PART}@(?:(?:[{_ALNUM}-]{{1,63}}+|[{_UNSPACED_SCRIPT_RANGES}]{{1,63}}+)\.){{1,8}}{_TOP_LEVEL_DOMAIN}",
    "access_key": r"(?:AKIA|ASIA)[A-Z\d]{16}|(?:gh[pousr]_|xox[abprs]-|sk-)[\w-]{20,}+",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}|(?:{_HEXTET}:){{0,4}}:(?:{_HEXTET}:){{0,4}}){_HEXTET}",
    "card": r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
}

# PII kinds whose separators are only formatting, and non-identifying prefixes that are preserved.
_KINDS_WITH_SEPARATORS = ("iban", "ipv6", "card", "ssn", "phone")
_PRESERVED_PREFIXES = {"phone": r"\+(?:[17]|\d\d)", "access_key": _KEY_PREFIX}

# PII kinds detected by context: names following a title or given name, and secrets in assignments.
_NAME = r"(?:\p{Lu}'|Ma?c)?\p{Lu}\p{Ll}++"
_GIVEN_NAMES = "|".join(
    name for script in SCRIPTS for name in script.female + script.male
)
_PERSON = (
    rf"{_START}(?:(?:{'|'.join(TITLES)})\.? |(?=\p{{Lu}})(?:{_GIVEN_NAMES})[ -])"
    rf"(?:(?:\p{{Lu}}|Dr|Prof)\. ){{0,3}}{_NAME}(?:[ -]{_NAME}){{0,2}}"
)
_ASSIGNED_SECRET = (
    r"""(?i)(?:passw(?:or)?d|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}"""
    r"""(?:= {0,3}["']?|: {0,3}["']|: {0,3}(?=\S{0,40}\d))([^\s"'\\]{5,}[\p{L}\p{N}])"""
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII and secrets in `text` with surrogates, adding `n_replaced` and a sorted `replaced_kinds` array.

    Detects email and IP addresses; phone, card, bank account and US Social Security numbers; access
    keys; values assigned to keywords such as "password"; and names that start with a title or a
    common given name. Once detected, a name or secret is replaced throughout its document.

    Surrogates are format-preserving and have valid check digits. Names keep their script, and their
    gender where it can be inferred from the name or a title. Each value maps to the same surrogate
    across the corpus regardless of separators. Names are mapped word by word, so "Ms Weber" still
    refers to "Anna Weber". Surrogates never collide with each other or with values found in the corpus.
    The mapping cannot be recomputed without `key`. Spark query plans and intermediate tables expose
    the key and the original values, so secure event logs and the shared folder like the input data.

    Rows without matches, including those with null or empty text, are unchanged and not shuffled.
    Only `text` is read, so IDs may be null or duplicated. Other columns pass through unless their
    names conflict with the two added columns. Empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    aliased = AliasedTable.of(docs, "text")
    scanned = materialize(
        aliased.rows.withColumn(
            "people",
            F.array_join(F.regexp_extract_all("text", F.lit(_PERSON), 0), "\n"),
        )
        .withColumns({"names": _extract_names(), "secrets": _extract_secrets()})
        .withColumn("mentions", F.regexp_extract_all("text", _mention_pattern(), 0))
        .withColumn("row", F.monotonically_increasing_id())
    )
    mentions = materialize(_with_entities(_extract_mentions(scanned)))
    replacements = (
        Lookup.of(assign_surrogates(mentions, key), ["kind", "value"])
        .join(mentions)
        .withColumn("written", _format_surrogate())
        .groupBy("row")
        .agg(F.expr("sort_array(collect_list(struct(place, kind, written))) AS found"))
    )
    segments = F.split("text", _mention_pattern())
    pseudonymized_text = F.array_join(
        F.zip_with(
            segments,
            "found.written",
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
    changed = (
        scanned.where("size(mentions) > 0")
        .join(replacements, "row")
        .withColumn("text", pseudonymized_text)
    )
    unchanged = scanned.where("mentions IS NULL OR size(mentions) = 0")
    result = changed.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        "*",
        "bigint(coalesce(array_size(found), 0)) AS n_replaced",
        "coalesce(sort_array(array_distinct(found.kind)), array()) AS replaced_kinds",
    )
    return aliased.restore(result, "n_replaced", "replaced_kinds")


def _extract_names() -> Column:
    """Extract the distinct name tokens from `people`, excluding titles."""
    return F.array_except(
        F.regexp_extract_all("people", F.lit(_NAME), 0), F.lit(list(TITLES))
    )


def _extract_given_names(titles: Sequence[str]) -> Column:
    """Extract given names that appear between one of `titles` and a family name."""
    pattern = rf"(?m)^(?:{'|'.join(titles)})\.? (?:\S+\. )*+({_NAME})(?:-{_NAME})? "
    return F.array_distinct(F.regexp_extract_all("people", F.lit(pattern), 1))


def _extract_secrets() -> Column:
    """Extract assigned secrets from `text`, sorted descending so each is matched before any of its prefixes."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_ASSIGNED_SECRET), 1)),
        asc=False,
    )


def _mention_pattern() -> Column:
    """Build a per-document regex that matches its `secrets`, all PII patterns and its `names`."""
    escaped_secrets = F.transform(
        "secrets", lambda secret: F.concat(F.lit(r"\Q"), secret, F.lit(r"\E"))
    )
    alternatives = F.concat_ws(
        "|", escaped_secrets, F.lit("|".join(_PII_PATTERNS.values())), "names"
    )
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return each `mention` with its `row` ID, position (`place`) and `gender`, if the document's titles agree on one."""
    is_female, is_male = (
        F.array_contains(names_column, F.col("mention"))
        for names_column in ("women", "men")
    )
    gender = F.when(is_female & ~is_male, "female").when(is_male & ~is_female, "male")
    return (
        scanned.withColumns(
            {
                "women": _extract_given_names(FEMALE_TITLES),
                "men": _extract_given_names(MALE_TITLES),
            }
        )
        .select(
            "row", "women", "men", F.posexplode("mentions").alias("place", "mention")
        )
        .select("row", "place", "mention", gender.alias("gender"))
    )


def _with_entities(mentions: DataFrame) -> DataFrame:
    """Split each `mention` into a preserved prefix (`opening`) and `rest`, and add its entity key (`kind`, `value`)."""
    mention = F.col("mention")
    kind = F.col("kind")
    rest = F.col("rest")
    kind_cases = [
        F.when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in {**_PII_PATTERNS, "name": _NAME}.items()
    ]
    prefix_cases = [
        F.when(kind == name, F.regexp_extract(mention, f"^(?:{pattern})", 0))
        for name, pattern in _PRESERVED_PREFIXES.items()
    ]
    normalized_value = (
        F.when(kind.isin(*_KINDS_WITH_SEPARATORS), _strip_separators(rest))
        .when(kind == "email", F.lower(rest))
        .otherwise(rest)
    )
    return (
        mentions.withColumn("kind", F.coalesce(*kind_cases, F.lit("secret")))
        .withColumn("opening", F.coalesce(*prefix_cases, F.lit("")))
        .withColumn("rest", F.substr(mention, F.length("opening") + 1))
        .withColumn("value", normalized_value)
        .drop("mention")
    )


def _strip_separators(text: Column) -> Column:
    return F.regexp_replace(text, r"\P{Alnum}", "")


def _format_surrogate() -> Column:
    """Format `surrogate` with the prefix, separators and letter case of the original mention."""
    kind = F.col("kind")
    rest = F.col("rest")
    surrogate = F.col("surrogate")

    def substitute_character(character: Column, position: Column) -> Column:
        surrogate_position = F.length(_strip_separators(F.left(rest, position + 1)))
        return F.when(
            character.rlike(r"\p{Alnum}"),
            F.substr(surrogate, surrogate_position, F.lit(1)),
        ).otherwise(character)

    formatted = (
        F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            F.array_join(F.transform(F.split(rest, ""), substitute_character), ""),
        )
        .when((kind == "email") & (rest == F.upper(rest)), F.upper(surrogate))
        .otherwise(surrogate)
    )
    return F.concat("opening", formatted)
