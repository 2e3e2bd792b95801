"""Detect each file's license from its own notices or from license files in its ancestor directories."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsquality.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from tsquality.operators.joins import Lookup
from tsquality.workspace import materialize

UNRECOGNISED = "NOASSERTION"

# A candidate notice is a line, sentence, paragraph or token window that contains one of these cues.
_CUES = (
    "licens",
    "licenc",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
_CUES += (
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "released under",
    "distributed under",
)

# Matches a bigram if a cue starts in its first token.
_CUE_START = r"^\S*(?:{})".format(
    "|".join(" ".join(re.findall(r"[a-z]+|\d", cue)) for cue in _CUES)
)

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][\w-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"

# A paragraph ends at a line that is blank or contains only comment markers.
_PARAGRAPH_END = r"\n[ \t\r#*/;%!<>-]*+\n"
_SENTENCE_END = rf"{_PARAGRAPH_END}|[.!?](?=\s)"

# Words and version numbers. Years are excluded because they do not identify a license.
_TOKEN = r"\p{L}+|(?<!\d)\d{1,2}(?:\.\d)?(?!\d)"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, least_similarity: float = 0.6
) -> DataFrame:
    """Return the applicable license for each row of `files` (`doc_id`, `path`, `text`).

    Every notice in a text, and the full text of a license file (LICENSE, COPYING.txt, etc.), is
    compared with `templates` (`license`, `text`) by TF-IDF cosine similarity over unigrams and
    bigrams. It is assigned the closest template's license if the score is at least `least_similarity`.
    Multiple matches in a file or directory are ranked with grants before "all rights reserved", then
    by amount of matching text, then by license name. A file without a notice inherits from the
    nearest directory that has a license file, starting with its own and moving up.

    Candidate notices are the lines, sentences and paragraphs containing a cue such as "license" or
    "copyright", plus template-length token windows around each cue. A notice is therefore detected
    even if it shares a line with other text or spans line and paragraph breaks.

    Returns `doc_id`, `path`, `license`, `similarity`, `origin` ("header", "license_file" or
    "inherited") and `license_path` (the declaring file). The last four are null if no license applies.
    A license file that matches no template yields "NOASSERTION", which is inherited like any license.

    Paths are split on "/", ignoring empty and "." segments. A file with a null path neither inherits
    nor propagates a license, and null or empty text has no notices. Null or duplicate IDs and rows
    are allowed. Other columns are ignored, and empty input produces empty output.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    normalized_templates = templates.selectExpr(
        "license", "lower(text) AS text", "xxhash64(lower(text)) AS template"
    )
    normalized_templates = normalized_templates.dropna().distinct()
    num_licenses = normalized_templates.select("license").distinct().count()
    term_weights = materialize(
        _compute_template_weights(normalized_templates, num_licenses)
    )
    scanned = materialize(
        _with_notices(files, _build_window_layouts(normalized_templates, term_weights))
    )
    notices = scanned.select("row", F.explode("notices").alias("text")).withColumn(
        "notice", F.sha2("text", 256)
    )
    matches = _match_closest_templates(
        notices.select("notice", "text").dropDuplicates(["notice"]),
        term_weights,
        num_licenses,
    )
    match_lookup = Lookup.of(
        matches.where(F.col("finding.similarity") >= least_similarity), ["notice"]
    )
    file_findings = (
        match_lookup.join(notices.drop("text"))
        .groupBy("row")
        .agg(F.expr("min(finding) AS finding"))
    )
    fallback_finding = F.when(
        F.col("is_license_file"),
        _finding_struct(F.lit(UNRECOGNISED), F.lit(0.0), F.lit(0.0)),
    )
    declared_licenses = materialize(
        scanned.join(file_findings, "row", "left").select(
            "doc_id",
            "path",
            "directory",
            "is_license_file",
            F.coalesce("finding", fallback_finding).alias("own"),
        )
    )
    return (
        Lookup.of(_find_nearest_license_files(declared_licenses), ["directory"])
        .join(declared_licenses, "left")
        .selectExpr(
            "doc_id",
            "path",
            "coalesce(own, above.own).license AS license",
            "coalesce(own, above.own).similarity AS similarity",
            """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' END AS origin""",
            "if(own IS NULL, above.path, path) AS license_path",
        )
    )


def _with_notices(files: DataFrame, window_layouts: Column) -> DataFrame:
    """Extract each file's directory and candidate notices. This is the only pass over the full texts."""

    def has_cue(text: Column) -> Column:
        return F.exists(F.lit(list(_CUES)), lambda cue: F.contains(text, cue))

    text, tokens = F.col("text"), F.col("words")
    segments = F.concat(
        *(
            F.split(text, delimiter)
            for delimiter in ("\n", _SENTENCE_END, _PARAGRAPH_END)
        )
    )
    candidates = F.concat(
        F.filter(segments, has_cue), _candidate_windows(tokens, window_layouts)
    )
    is_license_file = F.col("is_license_file")
    notices = F.array_distinct(
        F.array_compact(F.array_append(candidates, F.when(is_license_file, text)))
    )
    return (
        files.selectExpr("doc_id", "path", "lower(text) AS text")
        .withColumn(
            "parts", F.expr("array_remove(array_remove(split(path, '/'), ''), '.')")
        )
        .withColumn(
            "is_license_file",
            F.coalesce(F.try_element_at("parts", F.lit(-1)), F.lit("")).rlike(
                _LICENSE_FILE_PATTERN
            ),
        )
        .withColumn("words", F.when(is_license_file | has_cue(text), _tokenize(text)))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "path",
            F.expr(
                "array_join(slice(parts, 1, greatest(size(parts) - 1, 0)), '/') AS directory"
            ),
            "is_license_file",
            F.when(tokens.isNotNull(), notices).alias("notices"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(text, F.lit("licenc"), F.lit("licens")), F.lit(_TOKEN), 0
    )


def _cue_positions(tokens: Column) -> Column:
    """Return the zero-based positions of the tokens in which a cue starts."""

    def position_if_cue(token: Column, position: Column) -> Column:
        return F.when(
            F.concat_ws(" ", token, F.get(tokens, position + 1)).rlike(_CUE_START),
            position,
        )

    return F.array_compact(F.transform(tokens, position_if_cue))


def _build_window_layouts(templates: DataFrame, term_weights: DataFrame) -> Column:
    """Build a constant map from cue token to window layouts: `before` (cue offset), `length` and `names`.

    Each template is anchored on its least frequent cue tokens, which occur in every copy of it and
    produce the fewest candidate alignments. `names` holds its highest-IDF tokens, such as "apache".
    """
    template_keys = ["license", "template"]
    template_window = Window.partitionBy(*template_keys)
    rarest_terms = (
        term_weights.where(~F.col("term").contains(" "))
        .withColumn("highest", F.max("rarity").over(template_window))
        .where("rarity = highest")
        .select(*template_keys, "term")
    )
    layouts = (
        templates.withColumn("words", _tokenize(F.col("text")))
        .withColumn("before", F.explode(_cue_positions(F.col("words"))))
        .selectExpr(
            *template_keys, "words[before] AS cue", "before", "size(words) AS length"
        )
        .withColumn(
            "repeats", F.count("*").over(Window.partitionBy(*template_keys, "cue"))
        )
        .withColumn("fewest", F.min("repeats").over(template_window))
        .where("repeats = fewest")
        .join(rarest_terms, template_keys)
        .groupBy("cue", "before", "length")
        .agg(F.expr("collect_set(term) AS names"))
        .groupBy("cue")
        .agg(F.expr("collect_list(struct(before, length, names)) AS shapes"))
        .selectExpr("map_from_entries(collect_list(struct(cue, shapes))) AS by_cue")
    )
    return F.from_json(
        F.lit(layouts.select(F.to_json("by_cue")).first()[0]),
        layouts.schema["by_cue"].dataType,
    )


def _candidate_windows(tokens: Column, window_layouts: Column) -> Column:
    """Return the windows of `tokens` obtained by aligning each template's cue with the same token in the text.

    A window must contain one of the template's highest-IDF tokens. Otherwise it could omit the token
    that distinguishes two licenses, and "Eclipse Public License, Version 2.0" would match Apache.
    """

    def windows_at(position: Column) -> Column:
        def extract_window(layout: Column) -> Column:
            start = position - layout["before"]
            window_tokens = F.slice(
                tokens,
                F.greatest(start, F.lit(0)) + 1,
                layout["length"] + F.least(start, F.lit(0)),
            )
            return F.when(
                F.arrays_overlap(window_tokens, layout["names"]),
                F.array_join(window_tokens, " "),
            )

        return F.transform(
            F.try_element_at(window_layouts, F.get(tokens, position)), extract_window
        )

    return F.flatten(F.array_compact(F.transform(_cue_positions(tokens), windows_at)))


def _compute_term_frequencies(texts: DataFrame, *key_columns: str) -> DataFrame:
    """Compute the log-scaled `frequency` of each `term` in each row's lowercase `text`.

    Terms are counted by run length in a sorted per-row array, so a task holds only one text's terms at a time.
    """
    bigrams_sql = "array_compact(transform(words, (word, place) -> word || ' ' || get(words, place + 1)))"
    run_ends_sql = "array_compact(transform(terms, (term, place) -> if(term = get(terms, place + 1), NULL, place)))"
    run_lengths_sql = "transform(ends, (place, run) -> struct(terms[place] AS term, place - nvl(get(ends, run - 1), -1) AS n))"
    return (
        texts.select(*key_columns, _tokenize(F.col("text")).alias("words"))
        .selectExpr(*key_columns, f"sort_array(words || {bigrams_sql}) AS terms")
        .selectExpr("*", f"{run_ends_sql} AS ends")
        .selectExpr(*key_columns, f"inline({run_lengths_sql})")
        .selectExpr(*key_columns, "term", "1 + ln(n) AS frequency")
    )


def _inverse_document_frequency(
    document_frequency: Column, num_licenses: int
) -> Column:
    """Compute smoothed IDF over licenses rather than the corpus, so a file's result is independent of other files."""
    return 1 + F.log((1 + num_licenses) / (1 + document_frequency))


def _compute_template_weights(templates: DataFrame, num_licenses: int) -> DataFrame:
    """Compute the IDF (`rarity`) and L2-normalized TF-IDF (`unit_weight`) per `license`, `template` and `term`."""
    l2_norm = F.sqrt(
        F.sum(F.expr("weight * weight")).over(Window.partitionBy("license", "template"))
    )
    return (
        _compute_term_frequencies(templates, "license", "template")
        .withColumn(
            "rarity",
            _inverse_document_frequency(
                F.size(F.collect_set("license").over(Window.partitionBy("term"))),
                num_licenses,
            ),
        )
        .withColumn("weight", F.expr("frequency * rarity"))
        .withColumn("unit_weight", F.col("weight") / l2_norm)
    )


def _match_closest_templates(
    notices: DataFrame, term_weights: DataFrame, num_licenses: int
) -> DataFrame:
    """Return the best match (`finding`) for each `notice` that shares a term with a template.

    Sparse dot products are computed by joining with an inverted index of the templates. The index does
    not grow with the corpus, so it is always broadcast to avoid shuffling the notice terms for the join.
    """
    postings = F.expr(
        "collect_list(struct(license, template, unit_weight)) AS postings"
    )
    inverted_index = materialize(term_weights.groupBy("term", "rarity").agg(postings))
    notice_weights = (
        _compute_term_frequencies(notices, "notice")
        .join(F.broadcast(inverted_index), "term", "left")
        .withColumn(
            "weight",
            F.col("frequency")
            * F.coalesce("rarity", _inverse_document_frequency(F.lit(0), num_licenses)),
        )
    )
    notice_norms = notice_weights.groupBy("notice").agg(
        F.expr("sqrt(sum(weight * weight)) AS length")
    )
    return (
        notice_weights.select("notice", "weight", F.inline("postings"))
        .groupBy("notice", "license", "template")
        .agg(F.expr("sum(weight * unit_weight) AS product"))
        .join(notice_norms, "notice")
        .withColumn(
            "finding",
            _finding_struct(
                F.col("license"), F.col("product"), F.expr("product / length")
            ),
        )
        .groupBy("notice")
        .agg(F.expr("min(struct(-finding.similarity, finding)).finding AS finding"))
    )


def _finding_struct(
    license_id: Column, match_score: Column, similarity: Column
) -> Column:
    """Build a struct that sorts the highest-priority finding first. Rounding keeps summation order from breaking ties."""
    return F.struct(
        (license_id == ALL_RIGHTS_RESERVED).alias("grants_nothing"),
        (-F.round(match_score, 6)).alias("weakness"),
        license_id.alias("license"),
        F.round(similarity, 6).alias("similarity"),
    )


def _find_nearest_license_files(declared_licenses: DataFrame) -> DataFrame:
    """Return the finding and path of the nearest license file at or above each `directory`, as `above`.

    The ancestor join runs on distinct directories, so its cost is independent of the file count per directory.
    """
    directory_licenses = (
        declared_licenses.where("is_license_file")
        .groupBy("directory")
        .agg(F.expr("min(struct(own, path)) AS above"))
    )
    ancestors = (
        declared_licenses.select("directory")
        .distinct()
        .withColumn(
            "depth", F.expr("explode(sequence(0, array_size(split(directory, '/'))))")
        )
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    ancestor_licenses = Lookup.of(
        directory_licenses.withColumnRenamed("directory", "ancestor"), ["ancestor"]
    ).join(ancestors)
    return ancestor_licenses.groupBy("directory").agg(
        F.expr("max_by(above, depth) AS above")
    )
