"""Detect each file's licence from its own text or the nearest ancestor licence file.

Passages and templates are sparse TF-IDF vectors, joined on term to compute cosine similarity. A
term's weight is sqrt(count) * (1 + ln((T + 1) / (t + 1))), where t of the T licences contain it.
Only DataFrame operations are used, and the raw text is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.frames import document_key, passes, text_column
from landfall.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from landfall.session import CheckpointFn, checkpoint_to_scratch, create_literal_df

# Match words and numbers, dropping a trailing .0 so that version 2.0 matches 2 but not 2.1.
_TERM_PATTERN = r"\p{L}+|[1-9]\d*(?:\.[1-9]\d*)?"
_SENTENCE_END = r"\n|[.!?]\s"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_COMMENT_END = r"\n(?![ \t]*[#/*;%-])"
_LICENSE_FILE_PATTERN = r"(?i)(\A|/)((un)?licen[sc]e|copying|copyright)([._-][^/]*)?\z"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the detected `license` and its provenance for each (doc_id, path, text) row.

    A file's header comment and all of its paragraphs and sentences are compared with `templates`.
    Licence files, such as LICENSE or COPYING.txt, are also compared as a whole. A passage matches
    the most similar template for which it contains at least half the terms, provided their cosine
    similarity (`score`) is at least `threshold`. The match covering the most text determines the
    licence. "All rights reserved" is only a fallback, and ties go to the name that sorts last.

    An unmatched file inherits from the nearest enclosing directory with a matched licence file.
    `origin` is 'own', 'inherited' or 'none', and `license_path` is the file that matched.
    Paths use / as the separator. Null paths never inherit, and null or empty texts never match.
    Duplicate rows each get a result, and other columns are ignored.
    Texts are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    file_key = struct(document_key(), col("path").cast("string").alias("path")).alias(
        "file"
    )
    texts = files.select(file_key, text_column())
    with passes(files.sparkSession) as keep:
        template_vectors = keep(_vectorize_templates(files.sparkSession, templates))
        candidates = keep(_find_candidate_passages(texts, template_vectors, threshold))
        nearest = _find_nearest_templates(candidates, template_vectors, len(templates))
        passage_matches = keep(nearest.filter(col("score") >= threshold))
        file_matches = checkpoint_to_scratch(
            _select_best_matches(candidates.join(passage_matches, "passage_id"))
        )
        folders = files.select(
            _parent_directories(col("path").cast("string")).alias("folder")
        ).distinct()
        inherited = checkpoint_to_scratch(
            _resolve_inherited_licenses(folders, file_matches, keep)
        )

    resolved_match = coalesce("own", "inherited")
    origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return (
        texts.select("file", _parent_directories(col("file.path")).alias("folder"))
        .join(file_matches, "file", "left")
        .join(inherited, "folder", "left")
        .select(
            "file.doc.doc_id",
            "file.path",
            resolved_match.license.alias("license"),
            resolved_match.score.alias("score"),
            origin.otherwise("none").alias("origin"),
            resolved_match.path.alias("license_path"),
        )
    )


def _extract_terms(text: Column) -> Column:
    normalized_text = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized_text, lit(_TERM_PATTERN), 0)


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path, outermost first."""
    parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _vectorize_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a unit TF-IDF vector per template, as (license, wording, term, idf, weight, terms)."""
    entries = [(name, text) for name, texts in templates.items() for text in texts]
    template_rows = [(template_id, *entry) for template_id, entry in enumerate(entries)]
    term_counts = (
        create_literal_df(
            spark, template_rows, "wording int, license string, text string"
        )
        .select(
            "license", "wording", explode(_extract_terms(col("text"))).alias("term")
        )
        .groupBy("license", "wording", "term")
        .count()
    )
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    with_idf = term_counts.withColumn(
        "idf", 1 + log((len(templates) + 1) / (doc_frequency + 1))
    )
    weight = sqrt("count") * col("idf")
    window = Window.partitionBy("wording")
    norm = sqrt(F.sum(weight * weight).over(window))
    num_terms = count("*").over(window)
    return with_idf.withColumns({"weight": weight / norm, "terms": num_terms}).drop(
        "count"
    )


def _select_prefix_terms(template_vectors: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each template's highest-IDF terms that the rest cannot reach `threshold`."""
    window = Window.partitionBy("wording").orderBy("idf", "weight", "term")
    cumulative_norm = sqrt(F.sum(col("weight") * col("weight")).over(window))
    return template_vectors.withColumn("reach", cumulative_norm).filter(
        col("reach") >= threshold - 1e-9
    )


def _find_candidate_passages(
    texts: DataFrame, template_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return each file's candidate passages, with their `known` terms and `unknown` term count."""
    vocabulary, prefix_terms = (
        [row.term for row in terms.select("term").distinct().collect()]
        for terms in (
            template_vectors,
            _select_prefix_terms(template_vectors, threshold),
        )
    )
    license_file_text = when(col("file.path").rlike(_LICENSE_FILE_PATTERN), col("text"))
    passages = concat(
        array(coalesce(license_file_text, split("text", _COMMENT_END, 2)[0])),
        split("text", _PARAGRAPH_END),
        split("text", _SENTENCE_END),
    )
    known_terms = F.filter("terms", lambda term: term.isin(vocabulary))
    # Out-of-vocabulary terms have the highest weight, so the fraction of known terms bounds the
    # squared cosine. Neither filter has false negatives, and ordinary prose rarely passes both.
    mostly_known = size("known") >= col("length") * threshold**2 - 1e-9
    is_candidate = mostly_known & exists("known", lambda term: term.isin(prefix_terms))
    passage = struct("known", (col("length") - size("known")).alias("unknown"))
    return (
        texts.select("file", explode(passages).alias("text"))
        .select("file", _extract_terms(col("text")).alias("terms"))
        .select("file", size("terms").alias("length"), known_terms.alias("known"))
        # Filter via explode: predicate pushdown would re-evaluate the steps above per reference.
        .select("file", explode(when(is_candidate, array(passage))).alias("passage"))
        .withColumn("passage_id", xxhash64("passage"))
    )


def _find_nearest_templates(
    candidates: DataFrame, template_vectors: DataFrame, num_licenses: int
) -> DataFrame:
    """Return each distinct passage's `norm` and its nearest template's `score` and `license`."""
    term_counts = (
        candidates.select("passage_id", "passage")
        .distinct()
        .select("passage_id", "passage.unknown", explode("passage.known").alias("term"))
        .groupBy("passage_id", "unknown", "term")
        .count()
    )
    postings = template_vectors.groupBy("term", "idf").agg(
        collect_list(struct("license", "wording", "terms", "weight")).alias("postings")
    )
    term_weight = sqrt("count") * col("idf")
    known_squared_norm = F.sum(term_weight * term_weight).over(
        Window.partitionBy("passage_id")
    )
    norm = sqrt(
        known_squared_norm + col("unknown") * (1 + math.log(num_licenses + 1)) ** 2
    )
    cosine = F.round(F.sum(term_weight * col("weight")) / col("norm"), 9)
    return (
        # The templates were passed in from driver memory, so they are small enough to broadcast.
        term_counts.join(broadcast(postings), "term")
        .withColumn("norm", norm)
        .select("passage_id", "norm", "count", "idf", inline("postings"))
        .groupBy("passage_id", "norm", "license", "wording", "terms")
        .agg(cosine.alias("score"), count("*").alias("shared"))
        # One rare term can dominate a short template, but "MIT" alone should not count as a match.
        .filter("2 * shared >= terms")
        .groupBy("passage_id", "norm")
        .agg(F.max(struct("score", "license")).alias("nearest"))
        .select("passage_id", "norm", "nearest.*")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the match covering the most passage weight for each `file`, as `own`."""
    matched_weight = F.round(col("score") * col("norm"), 6).alias("evidence")
    grants_rights = (col("license") != ALL_RIGHTS_RESERVED).alias("grants")
    match = struct(grants_rights, matched_weight, "license", "score", "file.path")
    return matches.groupBy("file").agg(F.max(match).alias("own"))


def _resolve_inherited_licenses(
    folders: DataFrame, matches: DataFrame, keep: CheckpointFn
) -> DataFrame:
    """Return the match from the nearest licence file in or above each `folder`, as `inherited`."""
    licensed_folders = keep(
        matches.filter(col("own.path").rlike(_LICENSE_FILE_PATTERN))
        .groupBy(_parent_directories(col("own.path")).alias("ancestor"))
        .agg(F.max("own").alias("inherited"))
    )
    depths = sequence(lit(0), size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    return (
        folders.select("folder", explode(ancestors).alias("ancestor"))
        .join(licensed_folders, "ancestor")
        .groupBy("folder")
        .agg(max_by("inherited", size("ancestor")).alias("inherited"))
    )
