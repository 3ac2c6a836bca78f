"""Free-text comments: keyword counts, lexicon tags, sentiment and filtering.

Text is NFKC-normalised and lower-cased (an Arrow UDF where it is not plain ASCII,
since Spark has no NFKC function); word splitting, stop-word removal, lexicon
matching and counting are built-in Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pxlake.functions.text import nfkc_lower, not_blank, words
from pxlake.functions.times import month_in_zone
from pxlake.operators.bundles import materialize
from pxlake.operators.joins import broadcast_if_small
from pxlake.operators.metrics import NPS_LINK_ID

REPORTING_ZONE = "Europe/Zurich"


def comment_answers(fact: DataFrame) -> DataFrame:
    """String answers that are not blank."""
    return fact.filter((F.col("answer_kind") == "string") & not_blank(F.col("value_string")))


def stop_list(stop_words: DataFrame) -> DataFrame:
    return broadcast_if_small(stop_words.select(F.lower(F.col("word")).alias("stop"))
                              .filter(F.col("stop").isNotNull()).distinct())


def keyword_counts(fact: DataFrame, stop_words: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent non-stop words and two-word phrases; ties by term bytes.

    Each word is counted together with the word after it, so the stop words
    meet counted pairs instead of every word of every comment.
    """
    stop = stop_list(stop_words)
    c = comment_answers(fact).select(words(nfkc_lower(F.col("value_string"))).alias("w"))
    pairs = (c.select(F.explode(F.zip_with(
        F.col("w"), F.slice(F.col("w"), F.lit(2), F.size("w")),
        lambda a, b: F.struct(a.alias("word"), b.alias("next")))).alias("p"))
        .groupBy("p.word", "p.next").agg(F.count("*").alias("n")))
    kept = (pairs.join(stop.select(F.col("stop").alias("word")), "word", "left_anti")
            .join(stop.select(F.col("stop").alias("next"), F.lit(True).alias("next_stops")),
                  "next", "left"))
    phrase = F.when(F.col("next").isNotNull() & F.col("next_stops").isNull(), F.struct(
        F.concat_ws(" ", "word", "next").alias("term"), F.lit(2).alias("n_words")))
    terms = F.array(F.struct(F.col("word").alias("term"), F.lit(1).alias("n_words")), phrase)
    counts = (kept.select(F.explode(F.filter(terms, lambda t: t.isNotNull())).alias("t"), "n")
              .groupBy("t.term", "t.n_words").agg(F.sum("n").alias("count")))
    return _top_terms(counts, k)


def _top_terms(counts: DataFrame, k: int) -> DataFrame:
    top = counts.orderBy(F.col("count").desc(), F.col("term").asc()).limit(k)
    # ``top`` holds at most k rows, so ranking it in one partition is bounded.
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("count").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term",
                      F.col("n_words").cast("int").alias("n_words"), "count")


def comments(fact: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """One comment per (response, linkId): its first non-blank string answer with a time."""
    c = comment_answers(fact).filter(F.col("authored_ts").isNotNull())
    first = (c.groupBy("res_id", "item_linkid")
             .agg(F.min_by(F.struct("value_string", "authored_ts"), F.col("answer_ordinal"))
                  .alias("_f")))
    return first.select("res_id", F.col("item_linkid").alias("link_id"),
                        month_in_zone(F.col("_f.authored_ts"), zone).alias("month"),
                        F.col("_f.value_string").alias("text"))


def _sentiment(score: Column) -> Column:
    return (F.when(score > 0, "Positive").when(score < 0, "Negative").otherwise("Neutral"))


def detractor_terms(fact: DataFrame, stop_words: DataFrame, work_path: str) -> DataFrame:
    """Words by how much more likely detractors are to use them than promoters, as a difference of log-odds.

    A response scores 0 to 6 (detractor) or 9 to 10 (promoter) in the recommendation question; others do not
    count.  A word counts once per response, over all its comments.  Half a response is added to every count,
    so that a word of one side only has finite odds.
    """
    score = F.when((F.col("item_linkid") == NPS_LINK_ID) & (F.col("answer_ordinal") == 1), F.col("numeric_value"))
    comment = F.when((F.col("answer_kind") == "string") & not_blank(F.col("value_string")), F.col("value_string"))
    # Comments are apart by a line feed, so no word runs from one into the next.
    sides = (fact.select("res_id", score.alias("score"), comment.alias("comment"))
             .filter("score is not null or comment is not null").groupBy("res_id")
             .agg(F.max("score").alias("score"), F.array_join(F.collect_list("comment"), "\n").alias("text"))
             .withColumn("detractor", F.when(F.col("score").between(0, 6), True).when(F.col("score").between(9, 10), False))
             .filter(F.col("detractor").isNotNull()))
    # The null term stands for the response itself and counts both sides.
    terms = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(words(nfkc_lower(F.col("text")))))
    counts = materialize(sides.select("detractor", F.explode(terms).alias("term")).groupBy("term").agg(
        F.count_if("detractor").alias("detractors"), F.count_if(~F.col("detractor")).alias("promoters")), f"{work_path}/terms")
    totals = counts.filter(F.col("term").isNull()).first() or {"detractors": 0, "promoters": 0}

    def log_odds(side: str) -> Column:
        return F.ln((F.col(side) + 0.5) / (F.lit(totals[side]) - F.col(side) + 0.5))

    return (counts.filter(F.col("term").isNotNull()).join(stop_list(stop_words), F.col("term") == F.col("stop"), "left_anti")
            .withColumn("log_odds", log_odds("detractors") - log_odds("promoters")))


def comment_tags(fact: DataFrame, lexicon: DataFrame, zone: str = REPORTING_ZONE) -> DataFrame:
    """Lexicon tags and sentiment per comment; score sums matched word weights.

    Each comment becomes a row for itself, which carries its text, and one for each word.  Only words of the
    lexicon are kept, and the comment is put together again where it lies: the answers are computed once.
    """
    cm = comments(fact, zone)
    lex = broadcast_if_small(lexicon.select(F.lower(F.col("term")).alias("word"), "weight", "tag", F.lit(True).alias("_hit")))
    none = F.lit(None).cast("string")
    whole = F.struct(none.alias("word"), F.col("month"), F.col("text"))
    parts = F.concat(F.array(whole), F.transform(
        words(nfkc_lower(F.col("text"))), lambda w: F.struct(w.alias("word"), none.alias("month"), none.alias("text"))))
    out = (cm.select("res_id", "link_id", F.inline(parts)).join(lex, "word", "left")
           .filter(F.col("text").isNotNull() | F.col("_hit"))
           .groupBy("res_id", "link_id")
           .agg(F.max("month").alias("month"), F.max("text").alias("text"), F.sum("weight").alias("_score"),
                F.array_sort(F.collect_set("tag")).alias("_tags")))
    score = F.coalesce(F.col("_score"), F.lit(0.0)).cast("double")
    return out.select(
        "res_id", "link_id", "month", "text", score.alias("score"),
        _sentiment(score).alias("sentiment"),
        F.col("_tags").alias("tags"))


def sentiment_mix(tags: DataFrame) -> DataFrame:
    """Percent of positive, neutral and negative comments per month."""
    return (tags.groupBy("month")
            .agg(F.count("*").alias("n"),
                 F.count_if(F.col("sentiment") == "Positive").alias("_p"),
                 F.count_if(F.col("sentiment") == "Neutral").alias("_u"),
                 F.count_if(F.col("sentiment") == "Negative").alias("_m"))
            .select("month", "n",
                    (F.lit(100.0) * F.col("_p") / F.col("n")).alias("positive"),
                    (F.lit(100.0) * F.col("_u") / F.col("n")).alias("neutral"),
                    (F.lit(100.0) * F.col("_m") / F.col("n")).alias("negative")))


def comment_filter(tags: DataFrame, word: str | None = None, month: str | None = None) -> DataFrame:
    """Comments carrying tag ``word`` (exact) in ``month``; unset arguments match all."""
    out = tags
    if word is not None:
        out = out.filter(F.array_contains(F.col("tags"), word))
    if month is not None:
        out = out.filter(F.col("month") == month)
    return out.select("res_id", "link_id", "month", "text", "sentiment", "tags")
