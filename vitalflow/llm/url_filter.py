"""URL filtering by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAMS = (3, 4, 5)
FEATURES = 1 << 16

# What the labelled URLs are made of. Words of the categories that crawls commonly leave out:
# gambling, adult content, medicine and loan spam, piracy, malware, advertising.
UNWANTED_WORDS = """
casino poker roulette jackpot slots betting bets lottery gambling bingo blackjack
porn xxx escort erotic nude webcam sexy sex adult hookup fetish
viagra cialis pills steroids pharmacy payday loans forex replica bitcoin debt
torrent warez keygen crack cracked serial pirate nulled malware phishing spyware
adserver ads adtrack banners popup popunder clickbait doubleclick tracker tracking spam
""".split()
# Everyday subjects of ordinary sites.
ORDINARY_WORDS = """
news library university museum weather cooking recipes garden history science physics biology chemistry
travel hotel railway airport harbour bicycle hiking mountain river forest island ocean beach
music jazz orchestra theatre cinema photo painting design fashion poetry novel letters dictionary grammar
school teacher student college academy research journal archive magazine radio television
football tennis hockey running swimming yoga chess puzzle boardgame
health hospital dentist doctor nursing family parents children wedding church temple charity
city council parliament election police fire court law tax insurance bank
software code linux python database map calendar mail search wiki forum blog
farm maple apple bread coffee tea cheese wine market bakery restaurant
car engine tools furniture kitchen window bridge building architecture energy solar electric
horse dog cat bird fish insect plant flower tree animal stone metal glass paper cotton wool
""".split()
# Words that stand beside both kinds, so that they tell nothing.
COMPANIONS = ["", "best-", "my", "free-", "the-", "-online", "-world", "-club", "24", "-server", "s", "-farm"]
COMPANIONS_EACH = 6
DOMAINS = ["example.com", "example.net", "example.org"]
PATHS = ["/", "/en/12", "/de/345.html", "/fr/678/", "/es/90"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*+([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]))
    if not ordered:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*(
        F.when(((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
               F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule_host, rule_path in ordered))


def _hosts(words: list[str]) -> list[str]:
    """Each word with some of the companions before or behind it, below changing domains."""
    hosts = []
    for i, word in enumerate(words):
        for k in range(COMPANIONS_EACH):
            companion = COMPANIONS[(i + 5 * k) % len(COMPANIONS)]
            before = companion.endswith("-") or companion == "my"
            hosts.append((companion + word if before else word + companion) + "." + DOMAINS[(i + k) % len(DOMAINS)])
    return hosts


def labelled_urls(spark: SparkSession, unwanted: list[str] | None = None, ordinary: list[str] | None = None) -> DataFrame:
    """A training table ``(host, path, label)`` made from words, by default the built-in ones; label 1 is unwanted."""
    rows = [(host, PATHS[i % len(PATHS)], label)
            for label, words in ((1.0, unwanted or UNWANTED_WORDS), (0.0, ordinary or ORDINARY_WORDS))
            for i, host in enumerate(_hosts(words))]
    return spark.createDataFrame(rows, "host string, path string, label double")


def _with_characters(urls: DataFrame) -> DataFrame:
    """Characters of host and path; the host's carry a mark, so the two share no n-gram."""
    host = F.transform(F.split(F.concat(F.lit("^"), "host", F.lit("$")), ""), lambda c: F.concat(F.lit("h"), c))
    path = F.split(F.lower("path"), "")
    return urls.withColumn("_characters", F.concat(host, path))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``labelled(host, path, label)``."""
    columns = ", ".join(f"_grams{n}" for n in NGRAMS)
    return Pipeline(stages=[
        *(NGram(n=n, inputCol="_characters", outputCol=f"_grams{n}") for n in NGRAMS),
        SQLTransformer(statement=f"SELECT *, concat({columns}) AS _grams FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=1e-4, maxIter=50, standardization=False,
                           probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw"),
    ]).fit(_with_characters(labelled))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]], model: PipelineModel, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, blocked_probability)`` of every page.

    The fitting rule decides; without one, the classifier blocks from one half upwards. A null
    or malformed URL has empty host and path, fits no rule and is left to the classifier, too.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    host, path = split_url(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    unwanted = vector_to_array("_probability")[1]
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return (model.transform(_with_characters(pages)).withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(unwanted >= 0.5, "block").otherwise("allow")).alias("verdict"), unwanted.alias("blocked_probability")))
