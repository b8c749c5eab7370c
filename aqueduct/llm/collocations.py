"""Find phrases whose words stand together more often than chance would have it.

Every word starts one window: itself and the words after it, up to the longest phrase, cut off where
its piece of text ends. Only these longest windows are counted over the corpus. Each occurrence of a
phrase is the beginning of exactly one window, so a ROLLUP over the windows' shorter and shorter
beginnings sums the counts of all shorter phrases, single words and whole groups included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.llm.stored import discard, stored
from aqueduct.session import job_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that end a piece of text; no phrase runs across one.
ENDS = ".,;:!?\n\v\f\r"
#: A group's candidates are first ranked in so many parts, so that one task needn't sort them all.
PARTS = 256


def windows(docs: DataFrame, text: Column, group: Column, longest: int, least: int) -> DataFrame:
    """group_name, window (its words, joined by blanks) and n, how often the window occurs.

    Windows that occur fewer than ``least`` times count for their beginnings only and lose their last word.
    """
    plain = F.translate(text, UPPER + "\t" + ENDS, LOWER + " " + "\n" * len(ENDS))
    pieces = docs.select(group.alias("group_name"), F.explode(F.split(plain, "\n")).alias("piece"))
    words = pieces.select("group_name", F.array_remove(F.split("piece", " "), "").alias("words")).where(F.size("words") > 0)
    # The words beside those that follow them; arrays_zip fills the ends with nulls, which concat_ws leaves out.
    leads = F.arrays_zip("words", *[F.slice("words", F.lit(k), F.size("words")).alias(f"lead{k}") for k in range(2, longest + 1)])
    names = [f"w{k}" for k in range(1, longest + 1)]
    counted = words.select("group_name", F.inline(leads).alias(*names)).groupBy(
        "group_name", F.concat_ws(" ", *names).alias("window")).agg(F.count("*").alias("n"))
    return counted.withColumn("window", F.when(F.col("n") < least, F.substring_index("window", " ", longest - 1)).otherwise(F.col("window")))


def phrase_counts(counted: DataFrame, longest: int, least: int) -> DataFrame:
    """group_name, phrase, n_words and n of all phrases that occur ``least`` times; n_words 0 is the whole group."""
    # The beginnings as single words, so that no row holds a word twice; a window cut short has empty ones.
    shorter, rest, words = [f"word{k}" for k in range(1, longest)], F.col("window"), []
    for name in shorter:
        word = F.substring_index(rest, " ", 1)
        words.append(word.alias(name))
        rest = F.substr(rest, F.length(word) + 2)
    summed = counted.select("group_name", "n", *words).rollup("group_name", *shorter).agg(F.sum("n").alias("n"))
    level = sum((F.col(c).isNotNull().cast("int") for c in shorter), F.lit(0))
    # A window cut short by the end of its piece comes up again as its own longer beginnings.
    summed = summed.where(F.col("group_name").isNotNull() & ((F.col("n") >= least) | (level == 0)) & (F.coalesce(*reversed(shorter), F.lit("-")) != "")).select(
        "group_name", F.concat_ws(" ", *shorter).alias("phrase"), level.alias("n_words"), "n")
    whole = counted.where(F.col("n") >= least).select("group_name", F.col("window").alias("phrase"), F.lit(longest).alias("n_words"), "n")
    return summed.union(whole.where(F.size(F.split("phrase", " ")) == longest))


def scored(phrases: DataFrame, longest: int) -> DataFrame:
    """The phrases of two words or more with a, l, r and score of their lowest-scoring cut."""
    cuts = [F.when(F.col("n_words") > k, F.struct(
        F.lit(k).alias("k"), F.substring_index("phrase", " ", k).alias("first"),
        F.expr(f"substring_index(phrase, ' ', {k} - n_words)").alias("rest"))) for k in range(1, longest)]
    cut = phrases.where("n_words > 1").select("group_name", "phrase", "n_words", F.col("n").alias("a"), F.explode(F.array_compact(F.array(*cuts))).alias("cut"))
    cut = cut.select("group_name", "phrase", "n_words", "a", "cut.*")
    for part, count in ("first", "l"), ("rest", "r"):
        cut = cut.join(phrases.select("group_name", F.col("phrase").alias(part), F.col("n").alias(count)), ["group_name", part])
    wide = [F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")]  # products of counts may pass 64 bits
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * wide[0] * wide[0], wide[1] * wide[2])
    lowest = cut.groupBy("group_name", "phrase", "n_words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("group_name", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score")


def most_inside(phrases: DataFrame, longest: int) -> DataFrame:
    """group_name, phrase and longer, the count of the commonest longer phrase that holds it."""
    words = F.split("phrase", " ")
    parts = [F.when(F.col("n_words") >= max(start + size - 1, size + 1), F.concat_ws(" ", F.slice(words, start, size)))
             for size in range(2, longest) for start in range(1, longest - size + 2)]
    held = phrases.where("n_words > 2").select("group_name", "n", F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *parts))).alias("phrase"))
    return held.groupBy("group_name", "phrase").agg(F.max("n").alias("longer"))


def ranked(rows: DataFrame, group: str, order: list[Column], tie: str, top: int) -> DataFrame:
    """The first ``top`` rows of each group, with their rank; the winners of parts of it meet in the end."""
    part = F.pmod(F.xxhash64(tie), F.lit(PARTS))
    first = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, part).orderBy(*order))).where(F.col("rank") <= top)
    return first.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 3, least: int = 10,
                 inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each group's ``top`` phrases of 2 to ``longest`` words: group_col, rank, phrase, a, l, r, n and score.

    A to Z count as lower case; words end at blanks and tabs, phrases also at ``ENDS``. a counts the
    phrase, n all words of the group. A phrase is cut where its parts, counted by l and r, attract each
    other least; score is floor(1000000 * a * a / (l * r)) there. Phrases found fewer than ``least``
    times don't count, nor do those that mostly stand inside one longer phrase: in ``inside_percent``
    of 100 places or more. Ties go to the more frequent phrase, then to the first in byte order.

    Null texts hold no words, and a null group is ``und``. Repeated rows count each time; other columns
    aren't read. A table without words gives no rows.
    """
    if longest < 2:
        raise ValueError("a phrase has two words at least")
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "collocations")
    counted = stored(windows(docs, F.col(text_col), F.coalesce(F.col(group_col).cast("string"), F.lit("und")), longest, least), f"{folder}/windows")
    phrases = stored(phrase_counts(counted, longest, least), f"{folder}/phrases")
    discard(spark, f"{folder}/windows")
    kept = scored(phrases, longest).join(most_inside(phrases, longest), ["group_name", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    total = phrases.where("n_words = 0").select("group_name", "n")
    best = ranked(kept, "group_name", [F.desc("score"), F.desc("a"), F.asc("phrase")], "phrase", top)
    return best.join(total, "group_name").select(F.col("group_name").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score")


# Reference SQL (DuckDB) over a view named documents.
COLLOCATIONS_SQL = r"""
with p as (select coalesce(lang, 'und') as lang, unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) as piece from documents),
w as (select lang, regexp_extract_all(piece, '[^\x20\x09]+') as w from p),
g as (select lang, k, unnest([array_to_string(w[i:i + k - 1], ' ') for i in range(1, len(w) - k + 2)]) as phrase from w, range(1, 4) t(k)),
f as (select lang, k, phrase, count(*) as n from g group by all),
total as (select lang, sum(n)::bigint as n from f where k = 1 group by 1),
parts as (select lang, phrase, k, n as a, unnest(range(1, k)) as i from f where k > 1 and n >= 10),
named as (select *, array_to_string(string_split(phrase, ' ')[:i], ' ') as first, array_to_string(string_split(phrase, ' ')[i + 1:], ' ') as rest from parts),
often as materialized (select lang, phrase, n from f where n >= 10),
left_part as materialized (select named.*, often.n as l from named join often on often.lang = named.lang and often.phrase = first),
cut as (select c.lang, c.phrase, c.k, a, i, l, r.n as r, (1000000::hugeint * a * a) // (l::hugeint * r.n) as score
        from left_part c join often r on r.lang = c.lang and r.phrase = rest),
low as (select * from cut qualify row_number() over (partition by lang, phrase order by score, i) = 1),
kept as (select * from low s where not exists (
    select 1 from low b where b.lang = s.lang and b.k > s.k and 100 * b.a >= 50 * s.a and contains(' ' || b.phrase || ' ', ' ' || s.phrase || ' ')))
select lang, row_number() over (partition by lang order by score desc, a desc, phrase) as rank, phrase, a, l, r, n, score::bigint as score
from kept join total using (lang) qualify rank <= 2000"""
