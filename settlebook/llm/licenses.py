"""Detect license names and notices by diagonal voting, using only built-in DataFrame functions.

Each word k-gram in a document is hashed and joined to the template k-grams. Every hit votes for its
diagonal: the document position minus the template position. Inserting or deleting a word shifts
later votes to a nearby diagonal, so neighbouring diagonals are merged into bands. A band with
enough votes defines a candidate region, which is verified by word-level alignment against the
template to produce the matching spans.

Only the votes and the documents with a candidate region are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from settlebook.cluster.scratch import spill
from settlebook.llm.identity import assign_row_ids
from settlebook.llm.license_templates import TEMPLATES, Template
from settlebook.llm.words import (
    alphanumeric_word_count,
    alphanumeric_words,
    text_or_empty,
)
from settlebook.scaling.lookup import bloom_prefilter

# Above this total template word count, use a sort-merge join instead of a broadcast join.
_MAX_BROADCAST_WORDS = 2_000_000
# Alignment cost per edit. Each document word adds 1, so the shortest span wins edit distance ties.
_EDIT_COST = 1 << 32
_MATCHES_TYPE = (
    "array<struct<first_word: int, end_word: int, template: int, label: string, "
    "similarity: double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Find license matches and return ``(doc_id, n_words, matches)`` for every row.

    Each match is ``(first_word, end_word, template, label, similarity)``, and matches are sorted by
    those fields. The word range is zero-based and half-open, ``template`` indexes ``templates``,
    and ``similarity`` is ``1 - word edits / template length``. Every span within a template's edit
    limit is reported unless a more similar span overlaps it. Exact name matches may overlap, as may
    matches of different templates. ASCII case and punctuation are ignored. A template uses k-grams
    shorter than ``k`` if its allowed edits could alter all longer ones. Templates without words
    never match.

    Each row is scanned independently and in full, regardless of id or length, so duplicate rows get
    identical results. Null or empty text has no words and no matches. Other columns are ignored,
    and empty input returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, k)
    widths, total_words = templates_df.agg(
        collect_set("width"), zeroifnull(F.sum("length"))
    ).first()
    join_hint = "broadcast" if total_words <= _MAX_BROADCAST_WORDS else "merge"

    rows = assign_row_ids(docs).select("row", "doc_id", text_or_empty().alias("text"))
    votes = _hash_text_kgrams(rows, sorted(widths) or [k]).join(
        _hash_template_kgrams(templates_df).hint(join_hint), "gram"
    )
    candidates = spill(_find_candidate_regions(votes))
    regions = (
        candidates.join(templates_df.hint(join_hint), "template")
        .groupBy("row")
        .agg(
            collect_list(struct("first_word", "end_word", *templates_df.columns)).alias(
                "regions"
            )
        )
    )
    matches = (
        bloom_prefilter(rows, candidates, ["row"])
        .join(regions, "row")
        .select("row", _verify_candidates(col("regions"), col("text")).alias("matches"))
    )
    return (
        rows.select(
            "row", "doc_id", alphanumeric_word_count(col("text")).alias("n_words")
        )
        .join(matches, "row", "left")
        .select("doc_id", "n_words", coalesce("matches", array()).alias("matches"))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    template_array = from_json(
        lit(json.dumps([template._asdict() for template in templates])),
        "array<struct<label: string, text: string, edit_percent: int>>",
    )
    length = size("words")
    max_edits = least(floor(length * col("given.edit_percent") / 100), length - 1).cast(
        "int"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "given"))
        .withColumn("words", alphanumeric_words(col("given.text")))
        .filter(length > 0)
        .select(
            "template",
            "given.label",
            "words",
            length.alias("length"),
            least(floor(length / (max_edits + 1)), lit(k)).cast("int").alias("width"),
            max_edits.alias("edits"),
        )
    )


def _hash_template_kgrams(templates_df: DataFrame) -> DataFrame:
    """Return each template's k-gram hashes, their offsets and the minimum votes for a match."""
    n_kgrams = col("length") - col("width") + 1
    return templates_df.withColumn(
        "place", explode(sequence(lit(0), n_kgrams - 1))
    ).select(
        xxhash64(F.slice("words", col("place") + 1, "width")).alias("gram"),
        "template",
        "place",
        "length",
        "edits",
        # A single edit alters at most `width` k-grams.
        (n_kgrams - col("width") * col("edits")).alias("quorum"),
    )


def _hash_text_kgrams(rows: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``(row, position, gram)`` for all k-grams of the given widths."""
    shifted_words = [
        F.slice("words", offset + 1, size("words")).alias(f"word{offset}")
        for offset in range(widths[-1])
    ]
    lookahead = [col(f"ahead.word{offset}") for offset in range(widths[-1])]
    # In Spark, hashing several arguments gives the same result as hashing an array of them.
    hashes = [
        when(lookahead[width - 1].isNotNull(), xxhash64(*lookahead[:width]))
        for width in widths
    ]
    return (
        rows.select("row", alphanumeric_words(col("text")).alias("words"))
        .select(
            "row", posexplode(arrays_zip(*shifted_words)).alias("position", "ahead")
        )
        .select("row", "position", explode(array(*hashes)).alias("gram"))
    )


def _find_candidate_regions(votes: DataFrame) -> DataFrame:
    """Return ``(row, template, first_word, end_word)`` for each band meeting the vote threshold.

    A match deviates from its voted diagonals by at most the edit limit, so regions are padded by
    that amount. Bands are more than twice that distance apart, so no match lies in two regions.
    """
    group_keys = ["row", "template", "length", "edits", "quorum"]
    diagonal = col("diagonal")
    max_edits = col("edits")
    window = Window.partitionBy("row", "template").orderBy(diagonal)
    return (
        votes.groupBy(*group_keys, (col("position") - col("place")).alias("diagonal"))
        .agg(count("*").alias("votes"))
        .withColumn("is_apart", diagonal - lag(diagonal).over(window) > 2 * max_edits)
        .withColumn("band", count_if("is_apart").over(window))
        .groupBy(*group_keys, "band")
        .agg(
            F.sum("votes").alias("band_votes"),
            greatest(F.min(diagonal) - max_edits, lit(0)).alias("first_word"),
            (F.max(diagonal) + col("length") + max_edits).alias("end_word"),
        )
        .filter(col("band_votes") >= col("quorum"))
        .select("row", "template", "first_word", "end_word")
    )


def _verify_candidates(regions: Column, text: Column) -> Column:
    """Align all candidate regions of a document and return the sorted matches."""
    # Bind the words to the outer lambda's argument to tokenize once rather than once per region.
    matches = transform(
        array(alphanumeric_words(text)),
        lambda words: transform(regions, lambda region: _align_region(words, region)),
    )[0]
    return sort_array(flatten(matches))


def _align_region(words: Column, region: Column) -> Column:
    """Find matches in one region by semi-global alignment (a match may start at any word).

    The edit distance matrix is filled in anti-diagonal wavefronts with one cell per template word,
    each one document word behind the previous cell. A cell depends only on the previous two
    wavefronts, so each wavefront is computed with a single ``transform``.
    """

    def advance_wavefront(state: Column, wavefront_index: Column) -> Column:
        def compute_cell_cost(template_word: Column, template_pos: Column) -> Column:
            text_pos = wavefront_index - template_pos
            is_match = (text_pos >= region.first_word) & (
                template_word == get(words, text_pos)
            )
            diagonal_cost, upper_cost = (
                coalesce(get(wavefront, template_pos - 1), lit(0))
                for wavefront in (state.before, state.wave)
            )
            return least(
                diagonal_cost + when(is_match, 1).otherwise(_EDIT_COST + 1),
                upper_cost + _EDIT_COST,
                get(state.wave, template_pos) + (_EDIT_COST + 1),
            )

        cost = get(state.wave, region.length - 1)
        end_word = wavefront_index - region.length + 1
        return struct(
            state.wave.alias("before"),
            transform(region.words, compute_cell_cost).alias("wave"),
            _add_match(state.matches, region, cost, end_word).alias("matches"),
        )

    initial_costs = transform(
        region.words, lambda _, template_pos: (template_pos + 1) * _EDIT_COST
    )
    initial_state = struct(
        initial_costs.alias("before"),
        initial_costs.alias("wave"),
        array().cast(_MATCHES_TYPE).alias("matches"),
    )
    wavefront_indices = sequence(region.first_word, region.end_word + region.length - 1)
    return aggregate(
        wavefront_indices, initial_state, advance_wavefront, lambda state: state.matches
    )


def _add_match(
    matches: Column, region: Column, cost: Column, end_word: Column
) -> Column:
    """Add the span ending at ``end_word`` if within the edit limit, keeping the best on overlap."""
    first_word = end_word - (cost % _EDIT_COST).cast("int")
    edits = floor(cost / _EDIT_COST)
    similarity = 1 - edits / region.length
    span = array(
        struct(first_word, end_word, region.template, region.label, similarity)
    )
    span = span.cast(_MATCHES_TYPE)
    last_match = get(matches, size(matches) - 1)
    all_but_last = F.slice(matches, 1, size(matches) - 1)
    return (
        when(edits > region.edits, matches)
        .when(
            last_match.isNull() | (last_match.end_word <= first_word),
            concat(matches, span),
        )
        .when(similarity > last_match.similarity, concat(all_but_last, span))
        .otherwise(matches)
    )
