"""Extract recurring themes from each product's negative comments.

There is no predefined topic list. Collocations (words that usually occur together) are merged into
phrases such as "import wizard". Each clause has a subject, usually the phrase after a determiner
like "the" or "our", and the rest of the clause is the symptom. Subjects are ranked by their
frequency in a product's complaints and their lift over other products. Clauses often repeat, so
they are deduplicated before parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode_outer,
    get,
    lit,
    log,
    log1p,
    lower,
    md5,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unhex,
    when,
)

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.rules import NEGATIVE
from tallyhouse.functions.text import words
from tallyhouse.operators.frames import materialize, materialize_with_metrics
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.catalog import compute_table

THEMES_PER_PRODUCT = 5

# Matches pasted tokens: long unbroken strings with at least two case or digit transitions.
OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w.-])(?=[\w.-]{16})"
    r"(?=(?>[\w.-]*?(?:[a-z][A-Z]|[A-Z]{2}[a-z]|[A-Za-z]\d|\d[A-Za-z]|\d{4})){2})[\w.-]+"
)
# Clauses end at punctuation and emoji.
CLAUSE_END_PATTERN = r"[.!?,;:()\n\t\p{So}]+"

# English determiners, stop words and negations. A negation is merged with the word after it.
DETERMINERS = "my our the their this your".split()
STOP_WORDS = (
    DETERMINERS
    + (
        "a an and are as be but by for from has have i in is it its me of on or so that they was we "
        "were with you"
    ).split()
)
NEGATIONS = "can't cannot doesn't don't isn't never no not won't".split()

# Collocation threshold: a bigram's count divided by the geometric mean of its unigram counts.
MIN_COHESION = 0.4
MIN_MENTIONS = 2
# Log-likelihood ratio threshold, corresponding to a p-value of about 1e-5.
MIN_EVIDENCE = 10
# Smooths the baseline rate for other products by adding one mention in this many extra comments.
PRIOR_COMMENTS = 100


def count_clauses(comments: DataFrame) -> DataFrame:
    """Count the comments containing each `clause` per `product_id`, and how many are `bare`.

    A `bare` comment has no determiner to mark a subject, so its content is treated as the subject.
    """
    text = lower(regexp_replace("comment", OPAQUE_TOKEN_PATTERN, "."))
    clauses = array_distinct(
        transform(split(text, CLAUSE_END_PATTERN), lambda x: trim(x))
    )
    has_no_determiner = ~col("comment").rlike(rf"(?i)\b({'|'.join(DETERMINERS)}) +\w")
    return (
        comments.select(
            "product_id", has_no_determiner.alias("bare"), clauses.alias("clauses")
        )
        .select("product_id", "bare", explode_outer("clauses").alias("clause"))
        .filter(col("clause") != "")
        .groupBy("clause", "product_id")
        .agg(count("*").alias("uses"), count_if("bare").alias("bare"))
    )


def tokenize_clauses(clauses: DataFrame) -> DataFrame:
    """Explode clauses to one row per `word`, with its index (`place`) and prior word (`before`)."""
    return (
        clauses.select(_clause_id(), "uses", words("clause").alias("all"))
        .select("*", posexplode("all").alias("place", "word"))
        .withColumn("before", get("all", col("place") - 1))
        .drop("all")
    )


def find_collocations(tokens: DataFrame) -> DataFrame:
    """Return the bigrams whose words should be merged into one phrase."""
    tokens = tokens.filter(~col("word").isin(STOP_WORDS))
    bigrams = materialize(
        tokens.groupBy("before", "word").agg(F.sum("uses").alias("together"))
    )
    word_counts = bigrams.groupBy("word").agg(F.sum("together").alias("word_uses"))
    bigram_stats = lookup_join(bigrams, word_counts, ["word"])
    prev_word_counts = word_counts.toDF("before", "before_uses")
    bigram_stats = lookup_join(
        bigram_stats, prev_word_counts, ["before"], skewed_like=bigrams
    )
    cohesion = col("together") / sqrt("word_uses") / sqrt("before_uses")
    is_collocation = (col("together") >= MIN_MENTIONS) & (cohesion >= MIN_COHESION)
    return bigram_stats.filter(is_collocation | col("before").isin(NEGATIONS)).select(
        "before", "word"
    )


def find_subjects(tokens: DataFrame, collocations: DataFrame) -> DataFrame:
    """Extract the subject (`theme`) and `symptom` for each `clause_id`.

    `named` is true if the subject follows a determiner. Subjects followed by a description are
    preferred, so "this week the export is slow" yields "export" rather than "week".
    """
    joined_df = lookup_join(
        tokens, collocations.withColumn("gap", lit(" ")), ["before", "word"], "left"
    )
    delimited_word = concat(coalesce("gap", lit("\n")), "word").alias("text")
    # The list holds the words of one clause, so it is never larger than a single comment.
    ordered_words = sort_array(collect_list(struct("place", delimited_word)))["text"]
    phrases_expr = array_remove(split(array_join(ordered_words, ""), "\n"), "")
    phrases = col("phrases")

    def score_candidate(phrase: Column, index: Column) -> Column:
        follows_determiner = get(phrases, index - 1).isin(DETERMINERS).eqNullSafe(True)
        has_description = get(phrases, index + 1).isin(DETERMINERS).eqNullSafe(False)
        return struct(
            (~phrase.isin(STOP_WORDS)).alias("topical"),
            follows_determiner.alias("named"),
            (follows_determiner & has_description).alias("described"),
            (-index).alias("earliness"),
        )

    subject_index = -col("best.earliness")
    symptom = array_join(F.slice(phrases, subject_index + 2, size(phrases)), " ")
    return (
        joined_df.groupBy("clause_id")
        .agg(phrases_expr.alias("phrases"))
        .withColumn("best", array_max(transform(phrases, score_candidate)))
        .filter("best.topical")
        .select(
            "clause_id",
            phrases[subject_index].alias("theme"),
            "best.named",
            nullif(symptom, lit("")).alias("symptom"),
        )
    )


def count_subjects(comments: DataFrame) -> DataFrame:
    """Return total `mentions`, `direct` mentions and the typical `symptom` per product and `theme`.

    A mention is direct if it follows a determiner or its comment has no determiners. This excludes
    side remarks such as a trailing "please fix it".
    """
    clauses = materialize(count_clauses(comments))
    tokens = tokenize_clauses(
        clauses.groupBy("clause").agg(F.sum("uses").alias("uses"))
    )
    subjects = materialize(
        find_subjects(tokens, materialize(find_collocations(tokens)))
    )
    direct_mentions = when(col("named"), col("uses")).otherwise(col("bare"))
    symptom_counts = materialize(
        lookup_join(clauses.select("*", _clause_id()), subjects, ["clause_id"])
        .groupBy("product_id", "theme", "symptom")
        .agg(F.sum("uses").alias("uses"), F.sum(direct_mentions).alias("direct"))
    )
    symptom_totals = symptom_counts.groupBy("symptom").agg(
        F.sum("uses").alias("overall")
    )
    # Weight by global frequency so a common symptom outranks a one-off compliment in small samples.
    sort_key = struct(
        col("symptom").isNull(), -col("uses") * sqrt("overall"), "symptom"
    )
    return (
        lookup_join(symptom_counts, symptom_totals, ["symptom"], match_nulls=True)
        .groupBy("product_id", "theme")
        .agg(
            F.sum("uses").alias("mentions"),
            F.sum("direct").alias("direct"),
            min_by("symptom", sort_key).alias("symptom"),
        )
    )


def discover_themes(
    feedback: DataFrame, per_product: int = THEMES_PER_PRODUCT
) -> DataFrame:
    """Return the top themes in each product's negative comments, with their typical symptoms.

    `mentions` counts the clauses about a theme, and `share_pct` is mentions per 100 negative
    comments. `lift` is that share divided by the share across all other products. A product with
    no recurring theme gets one row with a null theme.
    """
    is_complaint = col("has_comment") & (col("rating_category") == NEGATIVE)
    comments = feedback.filter(is_complaint & col("product_id").isNotNull())
    comment_counts, metrics = materialize_with_metrics(
        comments.groupBy("product_id").agg(count("*").alias("negative_comments")),
        comments=coalesce(F.sum("negative_comments"), lit(0)),
    )
    theme_counts = materialize(count_subjects(comments))
    theme_totals = theme_counts.groupBy("theme").agg(
        F.sum("mentions").alias("everywhere")
    )
    recurring_themes = theme_counts.filter(col("mentions") >= MIN_MENTIONS)
    candidates = lookup_join(recurring_themes, theme_totals, ["theme"])
    candidates = lookup_join(
        candidates, comment_counts, ["product_id"], skewed_like=recurring_themes
    )

    mentions = col("mentions")
    product_comments = col("negative_comments")
    lift = col("lift")
    baseline_comments = metrics["comments"] + PRIOR_COMMENTS - product_comments
    baseline_rate = (col("everywhere") - mentions + 1) / baseline_comments
    is_significant = (lift > 1) & (
        mentions * (log(lift) + 1 / lift - 1) >= MIN_EVIDENCE
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        desc(mentions * log1p(lift)), "theme"
    )
    top_themes = (
        candidates.withColumn("lift", mentions / product_comments / baseline_rate)
        .filter((col("direct") >= MIN_MENTIONS) | is_significant)
        .withColumn("theme_rank", row_number().over(rank_window))
        .filter(col("theme_rank") <= per_product)
    )
    return comment_counts.join(
        top_themes.drop("negative_comments"), "product_id", "left"
    ).select(
        "product_id",
        "theme_rank",
        "theme",
        "symptom",
        "mentions",
        "negative_comments",
        percent(mentions, product_comments).alias("share_pct"),
        F.round(lift, 1).alias("lift"),
    )


def comment_themes(
    spark: SparkSession, source_dir: str, per_product: int = THEMES_PER_PRODUCT
) -> DataFrame:
    """Return the recurring themes in each product's negative comments, to explain low ratings."""
    return discover_themes(
        compute_table(spark, source_dir, "clean_feedback"), per_product
    )


def _clause_id() -> Column:
    """Hash the clause to a fixed-size key, to avoid repeating its full text on every token row."""
    return unhex(md5("clause")).alias("clause_id")
