"""Blocking unwanted pages by their address.

Rules for hosts and paths come first; the longest rule that fits decides. All
other addresses get the verdict of a logistic regression on hashed character
n-grams of host and path, learned from a small table of labelled addresses.

The model recognises new addresses by words it has seen, whole or in part. It
can't know unwanted words that are unlike all in the table; pass a longer table
to ``learn_url_model`` to cover them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM_BUCKETS = 1 << 12
GRAM_SIZES = (3, 4, 5)
ALLOW, BLOCK = "allow", "block"

# Made-up addresses that show what to block (advertising, tracking, gambling,
# adult and malware sites) and what to allow.
LABELLED_URLS = {
    BLOCK: """
        ads.example.com/banner/1 ads-server.example.net/click adserver.example.com/show/22
        ad-tracker.example.com/pixel.gif track.example.net/beacon tracking.example.com/p/3 www.ads-click.example.org/go
        clicktrack.example.com/r/98 banner-ads.example.net/728x90 popup-ads.example.com/win pixel-track.example.org/t/77
        casino.example.com/slots online-casino.example.net/bonus poker-bets.example.org/join www.bet-casino.example.com/en/55
        free-slots.example.com/play adult-video.example.net/watch xxx-porn.example.com/free sexcams.example.org/live
        porn.example.net/de/12 viagra-shop.example.net/buy malware-download.example.com/setup.exe
        free-crack.example.org/keygen phishing-login.example.net/verify win-prize.example.com/claim spam-offers.example.org/deal
        affiliate-ads.example.com/en/204
        blog.casino-nights.example.net/en/31 m.casino.example.org/fr/8 blog.free-spins.example.com/es/640 m.spam-links.example.com/de/12
        blog.adult-chat.example.org/en/2 m.cheap-meds.example.net/es/90 www.sports-bets.example.net/fr/417 www.spam-mail.example.org/en/5520
    """,
    ALLOW: """
        www.city-library.example.org/en/1 blog.gardening.example.com/fr/22 m.weather.example.net/de/4021 www.history-museum.example.org/es/7
        news.example.com/en/991 recipes.example.net/bread school.example.org/physics/3 www.hikers.example.com/en/204
        m.train-times.example.net/fr/12 blog.woodwork.example.org/oak music-theory.example.com/chords www.openmaths.example.net/de/55
        astronomy.example.org/planets/77 m.cycling.example.com/en/98 travel-notes.example.net/lisbon www.birdwatch.example.org/es/3
        health-advice.example.com/sleep blog.networks.example.net/en/340 poetry.example.org/sonnets www.repairs.example.com/fr/77
        address-book.example.net/en/15 roads.example.org/map downloads.example.com/manual.pdf m.threads.example.net/en/8123
        uploads.example.org/photo/5 www.leads-valley.example.com/en/70 sussex-walks.example.net/de/31 betterbread.example.org/en/9
        www.nation.example.com/en/43790 m.wandering.example.net/fr/281 blog.northland.example.org/es/14759 theatres.example.com/de/9834
        other-things.example.net/en/12774 blog.thinking.example.com/en/7857 m.thatched.example.org/de/1065 station.example.net/en/42362
        www.within.example.org/en/34431 motion.example.net/en/14991 blog.thunder.example.net/fr/25163 m.therapy.example.com/es/51097
        fashion.example.com/en/39680 www.fourth.example.net/de/31162 thorn.example.net/en/19149 m.tithe.example.org/en/10719
        blog.healthy.example.net/en/16991 www.youth.example.com/fr/3746 north.example.net/de/17357 thane.example.net/en/48381
        rhythm.example.net/en/7449 m.thistle.example.com/en/13278 www.thousand.example.org/es/45238 thank-you.example.net/en/9834
        fiction.example.net/de/14759 blog.that-one.example.com/en/7522 mother.example.net/fr/48643 m.pathway.example.net/en/40021
        notable.example.net/en/51097 blog.stable.example.org/en/17 www.athletes.example.com/de/6 tradition.example.net/es/820
    """,
}


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``rule`` (host and path) and ``verdict`` of the longest fitting rule, or null.

    The rules become part of the query plan, so this is for a short, curated list.
    """
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _with_grams(rows: DataFrame) -> DataFrame:
    """Hashed counts of the character n-grams of ``host`` and ``path``, marked apart, as ``features``."""

    def grams(text: Column, mark: str) -> list[Column]:
        return [
            F.when(
                F.length(text) >= n,
                F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n)))),
            ).otherwise(F.array().cast("array<string>"))
            for n in GRAM_SIZES
        ]

    host = F.concat(F.lit("^"), F.col("host"), F.lit("$"))
    terms = rows.withColumn("terms", F.concat(*grams(host, "h"), *grams(F.col("path"), "p")))
    return HashingTF(numFeatures=GRAM_BUCKETS, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def learn_url_model(spark: SparkSession, labelled: dict[str, str] | None = None) -> LogisticRegressionModel:
    """Fit on labelled addresses: white-space separated ``host/path`` texts by verdict."""
    labelled = labelled or LABELLED_URLS
    rows = [(float(v == BLOCK), "http://" + u) for v, urls in labelled.items() for u in urls.split()]
    table = spark.createDataFrame(rows, "label double, url string").coalesce(1)
    table = table.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(_with_grams(table))


def judge_urls(
    pages: DataFrame, rules: list[Rule], model: LogisticRegressionModel, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Return ``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for every row.

    ``rule`` is null where the model decided. An address that is null or has no
    ``://`` has empty host and path and is judged by the model. Repeated rows
    stay, other columns are ignored, and an empty table gives an empty result.
    """
    url = F.col(url_column).cast("string")
    rows = _with_grams(pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path")))
    judged = model.transform(rows).withColumn("block_probability", vector_to_array("probability")[1])
    return judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        "id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(F.col("block_probability") >= 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "block_probability",
    )
