"""Detect each file's licence from its own notice, falling back to the nearest licence file in its directory tree.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors over word unigrams
and bigrams. Keywords are only used to locate a notice: the line, paragraph and comment around each keyword are matched
in full, both alone and with their neighbours. Files with identical notices are deduplicated before matching. The
implementation uses only built-in Spark functions and joins.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millweir.functions.arrays import bind, literal_dataframe
from millweir.llm.documents import (
    select_id_and_text,
    keeps_only_result,
    get_path_column,
)
from millweir.llm.license_texts import (
    VARIANT_OF,
    full_texts,
    standard_texts,
    standard_titles,
)
from millweir.operators.joins import lookup_join
from millweir.operators.layout import (
    repartition_for_parallelism,
    with_column_computed_once,
)
from millweir.sources.scratch import materialize, materialize_and_aggregate

MIN_SIMILARITY = 0.45
# Licences share a lot of legal boilerplate, and the titles of two versions are nearly identical.
MIN_FILE_SIMILARITY = 0.65
MIN_TITLE_SIMILARITY = 0.8
# Versions of a long licence share most of their text, so require a near-exact match unless the title also matches.
MIN_UNTITLED_SIMILARITY = 0.9
# A partial notice must cover most of a template: a copied disclaimer alone covers half, for a similarity near 0.7.
MIN_PART_SIMILARITY = 0.8

# Licence file names, and the keyword stems that indicate a line or comment mentions a licence.
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*)?(\.(txt|md|rst|lesser|lib))?$"
)
_LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "public domain",
    "redistribut",
    "permission",
    "warrant",
)
# A line break and any comment markers inside a two-word keyword.
_WRAPPED_KEYWORD_PATTERN = r"(?i)(?<=rights|public)[ \t\r]*+\n\W*+(?=reserved|domain)"
# A line break that is not followed by a comment line.
_BLOCK_END_PATTERN = r"\n(?![ \t]*+(?:#|//|\*|--|;))"
# An opening or closing delimiter of a docstring or block comment.
_DELIMITER_PATTERN = r"\"{3}|'{3}|/\*|\*/|<!--|-->"
# A delimiter, or a line with no letters or digits.
_PARAGRAPH_END_PATTERN = rf"{_DELIMITER_PATTERN}|\n[^\p{{L}}\p{{N}}\n]*+\n"
# Skips any copyright lines, then captures the first two non-blank lines (group 1) and the first alone (group 2).
_TITLE_PATTERN = r"(?i)^(?:\s*+copyright\b[^\n]*+)*+((\s*+[^\n]*+)\s*+[^\n]*+)"
# The copyright holder is irrelevant to the licence terms.
_COPYRIGHT_HOLDER_PATTERN = (
    r"copyright (?:\(c\)|©|\d{4})[^\n]*?(?=all rights|licen[cs]ed|\n|$)"
)


def _create_templates_df(
    spark: SparkSession, texts: Iterable[tuple[str, str]]
) -> DataFrame:
    return literal_dataframe(
        spark,
        [{"license": key, "text": text} for key, text in texts],
        "license string, text string",
    )


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame of ``license`` and ``text``."""
    return _create_templates_df(spark, standard_texts())


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read templates from a folder of ``<license>.txt`` files, such as the full texts of the SPDX licence list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        license_id.alias("license"), F.col("value").alias("text")
    )


def _contains_keyword(
    text: Column, keywords: Iterable[str] = _LICENSE_KEYWORDS
) -> Column:
    """Check for keywords in their common casings. Substring search is much faster than a case-insensitive regex."""
    variants = sorted(
        {
            form
            for keyword in keywords
            for form in (keyword[1:], keyword.title()[1:], keyword.upper())
        }
    )
    return F.exists(
        F.array(*map(F.lit, variants)), lambda variant: F.contains(text, variant)
    )


def _cluster_positions(places: Column) -> Column:
    """Cluster sorted positions into runs with gaps below 1, 2, 4, etc., each encoded as ``first * 2**32 + length``."""

    def find_boundaries(gap: Column, offset: int) -> Column:
        return F.filter(
            places,
            lambda pos, i: F.coalesce(
                F.abs(F.get(places, i + offset) - pos) >= gap, F.lit(True)
            ),
        )

    def encode_runs(gap: Column) -> Column:
        return F.zip_with(
            find_boundaries(gap, -1),
            find_boundaries(gap, 1),
            lambda first, last: first * 2**32 + last - first + 1,
        )

    exponents = F.sequence(
        F.lit(0), F.length(F.bin(F.coalesce(F.array_max(places), F.lit(0))))
    )
    return F.array_distinct(
        F.flatten(F.transform(exponents, lambda exponent: encode_runs(2**exponent)))
    )


def _extract_keyword_passages(pieces: Column) -> Column:
    """Return each segment with a keyword, and each cluster of them with the text in between. The last covers all."""

    def join_run(run: Column) -> Column:
        return F.array_join(F.slice(pieces, F.shiftright(run, 32), run % 2**32), "\n")

    keyword_positions = F.array_compact(
        F.transform(pieces, lambda piece, i: F.when(_contains_keyword(piece), i + 1))
    )
    return F.transform(bind(keyword_positions, _cluster_positions), join_run)


def _extract_candidate_notices(text: Column, is_license_file: Column) -> Column:
    """Extract a file's candidate notices: ``complete`` passages, which contain all its keywords, and ``parts``.

    A licence file is treated as a single complete passage.
    """

    def classify_passages(passage_groups: Column) -> Column:
        complete = F.array_distinct(
            F.array_compact(
                F.transform(
                    passage_groups, lambda group: F.get(group, F.size(group) - 1)
                )
            )
        )
        parts = F.array_except(F.flatten(passage_groups), complete)
        return F.when(
            F.size(complete) > 0,
            F.struct(complete.alias("complete"), parts.alias("parts")),
        )

    def extract_passages(content: Column) -> Column:
        splits = F.array(
            *(
                F.split(content, pattern)
                for pattern in (
                    _BLOCK_END_PATTERN,
                    _PARAGRAPH_END_PATTERN,
                    _DELIMITER_PATTERN,
                )
            )
        )
        return bind(F.transform(splits, _extract_keyword_passages), classify_passages)

    whole_file_notice = F.struct(
        F.array(text).alias("complete"), F.array().cast("array<string>").alias("parts")
    )
    may_have_keyword = _contains_keyword(
        text, [keyword.split()[-1] for keyword in _LICENSE_KEYWORDS]
    )
    unwrapped = F.regexp_replace(text, _WRAPPED_KEYWORD_PATTERN, " ")
    return F.when(is_license_file, whole_file_notice).when(
        may_have_keyword, bind(unwrapped, extract_passages)
    )


def _compute_term_frequencies(texts: DataFrame, key_col: str) -> DataFrame:
    """Tokenize ``text`` and return ``key_col``, each hashed ``term`` and its sublinear term frequency ``tf``."""
    words = F.regexp_extract_all(
        F.regexp_replace(F.lower("text"), _COPYRIGHT_HOLDER_PATTERN, " "),
        F.lit(r"[\p{L}\p{N}]+"),
        0,
    )

    def hash_terms(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda word, i: F.concat(F.get(tokens, i - 1), F.lit(" "), word)
        )
        return F.sort_array(
            F.transform(
                F.concat(tokens, F.array_compact(bigrams)),
                lambda term: F.xxhash64(term),
            )
        )

    # Count terms within each row to avoid shuffling the terms of a long text.
    def count_terms(hashes: Column) -> Column:
        def compute_frequencies(run_ends: Column) -> Column:
            def compute_frequency(run_end: Column, i: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1))
                return F.struct(
                    F.get(hashes, run_end).alias("term"), (1 + F.log(count)).alias("tf")
                )

            return F.transform(run_ends, compute_frequency)

        run_ends = F.transform(
            hashes, lambda term, i: F.when(~term.eqNullSafe(F.get(hashes, i + 1)), i)
        )
        return bind(F.array_compact(run_ends), compute_frequencies)

    return texts.select(key_col, F.inline(bind(bind(words, hash_terms), count_terms)))


def _build_template_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and its L2-normalised weight in every template containing it."""
    distinct = templates.select("license", "text").dropna().distinct()
    keyed = distinct.select(
        F.struct("license", F.xxhash64("text").alias("variant")).alias("template"),
        "text",
    )
    keyed, num_templates = materialize_and_aggregate(keyed, F.count("*"))
    terms = _compute_term_frequencies(keyed, "template")
    idf_by_term = terms.groupBy("term").agg(
        (1 + F.log((num_templates + 1) / (F.count("*") + 1))).alias("idf")
    )
    weight = F.col("tf") * F.col("idf")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    posting = F.struct("template", unit_weight.alias("unit")).alias("posting")
    weighted = terms.join(idf_by_term, "term").select("term", "idf", posting)
    return materialize(
        weighted.groupBy("term", "idf").agg(F.collect_list("posting").alias("postings"))
    )


def _find_best_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best ``license``, its cosine ``similarity`` and the notice's L2 norm (``length``) per ``notice_key``.

    Ties are broken by licence name. Out-of-vocabulary terms get the minimum IDF and only add to the notice's norm.
    """
    terms = lookup_join(
        _compute_term_frequencies(notices, "notice_key"),
        _build_template_postings(templates),
        ["term"],
    )
    terms = terms.withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    norms = terms.groupBy("notice_key").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    by_pair = terms.select("notice_key", "weight", F.inline("postings")).groupBy(
        "notice_key", "template"
    )
    dot_products = by_pair.agg(
        F.sum(F.col("weight") * F.col("unit")).alias("product")
    ).join(norms, "notice_key")
    neg_similarity = -F.round(F.col("product") / F.col("length"), 9)
    best = F.min(
        F.struct(neg_similarity.alias("by"), "template.license", "length")
    ).alias("best")
    best = dot_products.groupBy("notice_key").agg(best)
    return best.select(
        "notice_key",
        "best.license",
        (-F.col("best.by")).alias("similarity"),
        "best.length",
    )


def _match_titles(files: DataFrame) -> DataFrame:
    """Return the licence named in each file's first one or two lines, if any, as ``titled`` per ``notice_key``."""
    titles = F.posexplode(
        F.array(*(F.regexp_extract("text", _TITLE_PATTERN, group) for group in (1, 2)))
    )
    titles = files.select("notice_key", titles.alias("head", "text"))
    titles = titles.select(F.struct("notice_key", "head").alias("notice_key"), "text")
    matches = _find_best_templates(
        titles, _create_templates_df(files.sparkSession, standard_titles())
    )
    by_file = matches.where(F.col("similarity") >= MIN_TITLE_SIMILARITY).groupBy(
        "notice_key.notice_key"
    )
    return by_file.agg(
        F.min_by("license", F.struct(-F.col("similarity"), "license")).alias("titled")
    )


def _match_full_texts(files: DataFrame) -> DataFrame:
    """Match whole licence files against full texts. A title only selects among licences with the matched wording."""
    spark = files.sparkSession
    similarity = F.col("similarity")
    text_license = F.col("license")
    text_matches = _find_best_templates(
        files, _create_templates_df(spark, full_texts().items())
    )
    matches = text_matches.join(_match_titles(files), "notice_key", "left")

    title_license = F.col("titled")
    base_licenses = F.create_map(
        *(F.lit(key) for pair in VARIANT_OF.items() for key in pair)
    )
    title_agrees = (title_license == text_license) | (
        F.try_element_at(base_licenses, title_license) == text_license
    )
    is_unambiguous = (similarity >= MIN_UNTITLED_SIMILARITY) & ~text_license.isin(
        *VARIANT_OF.values()
    )
    resolved = matches.withColumn(
        "license",
        F.when(title_agrees, title_license).when(is_unambiguous, text_license),
    ).drop("titled")
    return resolved.where(similarity >= MIN_FILE_SIMILARITY).dropna(subset="license")


def _match_notices(
    notices: DataFrame, templates: DataFrame | None, min_similarity: float
) -> DataFrame:
    """Return each notice's best match if similar enough. By default, also match licence files against full texts."""
    spark = notices.sparkSession
    similarity = F.col("similarity")
    if templates is not None:
        return _find_best_templates(notices, templates).where(
            similarity >= min_similarity
        )
    is_license_file = F.col("notice_key.is_license_file")
    matches = _find_best_templates(notices, standard_templates(spark))
    matches = matches.where(~is_license_file | (similarity >= MIN_FILE_SIMILARITY))
    return matches.unionByName(_match_full_texts(notices.where(is_license_file))).where(
        similarity >= min_similarity
    )


def _select_best_match_per_file(matches: DataFrame) -> DataFrame:
    """Return the ``license`` and ``similarity`` of the best match for each ``file_key``.

    Each passage's similarity is weighted by the length of its projection onto the template. A full notice therefore
    outranks both a single line that resembles a short template and the same notice surrounded by unrelated text.
    """
    similarity = F.col("similarity")
    matches = matches.where(
        ~F.col("notice_key.is_part") | (similarity >= MIN_PART_SIMILARITY)
    )
    overlap_weight = F.when(F.col("notice_key.is_license_file"), 1.0).otherwise(
        similarity * F.col("length")
    )
    best = F.min(
        F.struct(-F.round(similarity * overlap_weight, 9), "license", "similarity")
    ).alias("best")
    return (
        matches.groupBy("notice_key.file_key")
        .agg(best)
        .select("file_key", "best.license", "best.similarity")
    )


def _resolve_inherited_licenses(matched: DataFrame) -> DataFrame:
    """Find the ``nearest`` licence file in each ``directory`` or its ancestors, omitting directories with none."""
    rank = F.struct(F.col("own.license").isNull(), -F.col("own.similarity"), "path")
    declared = matched.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    declared = declared.agg(F.min_by("own", rank).alias("declared"))

    depth = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors = (
        matched.select("directory").dropna().distinct().select("directory", depth)
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    ancestor_licenses = lookup_join(
        ancestors, materialize(declared), ["ancestor"], "inner"
    )
    return materialize(
        ancestor_licenses.groupBy("directory").agg(
            F.max_by("declared", "depth").alias("nearest")
        )
    )


@keeps_only_result
def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``declared_in`` and ``origin`` for each input row.

    ``docs`` has a slash-separated ``path``, prefixed with the repository if there are several. ``templates`` has
    ``license`` and ``text``, with any number of texts per licence. The built-in templates identify a long licence by
    its notice and, in a licence file, also by its full text. With those templates, a licence file as a whole must
    reach :data:`MIN_FILE_SIMILARITY`. A full-text match also requires a matching title if the licence has variants or
    the similarity is below :data:`MIN_UNTITLED_SIMILARITY`. Use :func:`read_templates` to match against other texts.

    ``origin`` is ``own`` if the file's notice matches a template with a cosine similarity of at least
    ``min_similarity``. Otherwise the best-matching licence file in the nearest directory that has one is used. The
    origin is then ``inherited``, or ``unrecognised`` with a null licence if that file matches nothing, since it still
    overrides licences in parent directories. With no licence file, the origin is ``none``. A passage that omits some
    of a file's keywords counts as its notice only if it reaches :data:`MIN_PART_SIMILARITY`.

    A null or empty text has no notice, and a null or missing path inherits nothing. Rows with null or duplicate ids
    or paths are scanned like any other row.
    """
    df = repartition_for_parallelism(select_id_and_text(docs, get_path_column(docs)))
    df = df.withColumn(
        "parts", F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    )
    df = df.withColumns(
        {
            "directory": F.slice(
                "parts", 1, F.greatest(F.array_size("parts") - 1, F.lit(0))
            ),
            "is_license_file": F.coalesce(
                F.try_element_at("parts", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
                F.lit(False),
            ),
        }
    )
    df = with_column_computed_once(
        df,
        "notices",
        _extract_candidate_notices(F.col("text"), F.col("is_license_file")),
    )
    file_key = F.unhex(
        F.md5(F.concat(F.col("is_license_file").cast("string"), F.to_json("notices")))
    )
    extracted = materialize(df.drop("text", "parts").withColumn("file_key", file_key))

    files = extracted.where(F.col("file_key").isNotNull()).select(
        "file_key", "is_license_file", "notices"
    )
    passages = F.posexplode(F.concat("notices.complete", "notices.parts")).alias(
        "number", "text"
    )
    notices = files.dropDuplicates(["file_key"]).select(
        "*", F.size("notices.complete").alias("first_part"), passages
    )
    is_part = (F.col("number") >= F.col("first_part")).alias("is_part")
    notice_key = F.struct("file_key", "number", "is_license_file", is_part).alias(
        "notice_key"
    )
    notices = materialize(notices.select(notice_key, "text"))
    best_matches = materialize(
        _select_best_match_per_file(_match_notices(notices, templates, min_similarity))
    )
    own_license = F.struct(
        "license", "similarity", F.col("path").alias("declared_in")
    ).alias("own")
    matched = lookup_join(extracted.drop("notices"), best_matches, ["file_key"])
    matched = materialize(
        matched.select("doc_id", "path", "directory", "is_license_file", own_license)
    )

    has_own_license = F.col("own.license").isNotNull()
    nearest = F.col("nearest")
    origin = F.when(has_own_license, "own").when(
        nearest["license"].isNotNull(), "inherited"
    )
    origin = origin.when(nearest.isNotNull(), "unrecognised").otherwise("none")
    resolved = lookup_join(matched, _resolve_inherited_licenses(matched), ["directory"])
    resolved = resolved.withColumn(
        "terms", F.when(has_own_license, F.col("own")).otherwise(nearest)
    )
    return resolved.select("doc_id", "path", "terms.*", origin.alias("origin"))
