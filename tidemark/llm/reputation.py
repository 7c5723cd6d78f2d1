"""Host reputation: judge urls by what labelled pages of their host turned out to be.

Few hosts have many labelled pages. Each level of the name therefore borrows
strength from the one above: a suffix (``com``) is shrunk towards all pages, a
registered domain (``example.com``) towards its suffix, a host towards its
domain. The prior of a level is a beta distribution around the parent's mean;
its strength comes from the data, by how much the children of that level differ.
A host without labelled pages is judged by what its domain lets expect, or its
suffix, or all pages: by the nearest that has some.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored, text_of

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Second-level labels under which countries register names, as in ``example.co.uk``.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
#: An IPv4 address. Its last numbers say nothing of who owns it.
ADDRESS = r"^\d+(\.\d+){3}$"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(text_of(url), URL, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(text_of(url), URL, 2)


def name_of(host: Column) -> Column:
    """The host without user, port and closing dot."""
    return F.regexp_extract(host, r"(?s)^(?:.*@)?(.*?)\.?(?::\d*)?$", 1)


def suffix_of(name: Column) -> Column:
    """The last label, or the last two where a country registers names below the second. An IP address is its own."""
    shared = rf"(?:^|\.)((?:{'|'.join(SHARED_LABELS)})\.[a-z][a-z])$"
    two = F.regexp_extract(name, shared, 1)
    return F.when(name.rlike(ADDRESS), name).when(two != "", two).otherwise(F.substring_index(name, ".", -1))


def domain_of(name: Column) -> Column:
    """The registered domain: the suffix and one label more. An IP address is its own."""
    labels = F.when(suffix_of(name).contains("."), F.lit(-3)).otherwise(F.lit(-2))
    shortened = F.when(labels == -3, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(name.rlike(ADDRESS), name).otherwise(shortened)


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Add the ``domain`` and ``suffix`` of each ``host``, and ``all``, which is the same for every host."""
    name = name_of(F.col("host"))
    return hosts.withColumns({"domain": domain_of(name), "suffix": suffix_of(name), "all": F.lit(1)})


def _shrunk(children: DataFrame, parents: DataFrame, parent: str) -> tuple[DataFrame, float]:
    """Posterior ``alpha`` and ``beta`` of each child from its counts and its parent's mean, and the prior's strength.

    The prior's strength m is fitted by moments over all children of the level:
    shares of n pages vary by mean * (1 - mean) * (1/n + (1 - 1/n) / (m + 1)).
    """
    # Read twice, and by every level below: written once, each level is worked out once.
    joined = stored(children.join(parents.select(parent, F.col("mean").alias("prior")), parent), "page-outcomes")
    share, n = F.col("bad") / F.col("n"), F.col("n")
    spread = F.col("prior") * (1 - F.col("prior"))
    # Null where no child has two pages: nothing shows then how much they differ.
    excess = F.sum(n * (share - F.col("prior")) ** 2 - spread) / F.nullif(F.sum((n - 1) * spread), F.lit(0.0))
    # Children that differ no more than chance allows get a strong prior, very unlike ones a weak one.
    strength = joined.agg(1 / F.greatest(F.least(F.coalesce(excess, F.lit(0.1)), F.lit(0.5)), F.lit(0.001)) - 1).first()[0]
    alpha = F.col("prior") * strength + F.col("bad")
    beta = (1 - F.col("prior")) * strength + F.col("n") - F.col("bad")
    return joined.withColumns({"alpha": alpha, "beta": beta, "mean": alpha / (alpha + beta)}).drop("prior"), strength


def _bounded(level: DataFrame, z: float, below: Sequence[float] = ()) -> DataFrame:
    """Add ``at_least``, the lower bound of ``mean``, ``z`` standard deviations below.

    ``below`` holds the strengths of the levels between this one and a host without
    labels: at each, its name may differ from the mean as much as others of that level do.
    """
    size, spread = F.col("alpha") + F.col("beta"), F.col("mean") * (1 - F.col("mean"))
    variance = F.col("alpha") * F.col("beta") / (size * size * (size + 1))
    for strength in below:
        variance = variance + (spread - variance) / (strength + 1)
    return level.withColumn("at_least", F.greatest(F.col("mean") - z * F.sqrt(variance), F.lit(0.0)))


def _levels(outcomes: DataFrame, z: float) -> dict[str, DataFrame]:
    """By level, nearest first: ``mean`` and ``at_least`` of its names, for hosts with labelled pages and, above, for hosts without."""
    labelled = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("int").alias("bad"))
    counted = labelled.where("bad is not null and host != ''").groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = stored(_with_levels(counted), "labelled-hosts")
    total = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    alpha, beta = F.col("bad") + 0.5, F.col("n") - F.col("bad") + 0.5
    everything = total("all").withColumns({"alpha": alpha, "beta": beta, "mean": alpha / (F.col("n") + 1)})
    suffixes, of_suffixes = _shrunk(total("suffix", "all"), everything, "all")
    domains, of_domains = _shrunk(total("domain", "suffix"), suffixes, "suffix")
    scores, of_hosts = _shrunk(hosts, domains, "domain")
    return {
        "host": _bounded(scores, z),
        "domain": _bounded(domains, z, [of_hosts]),
        "suffix": _bounded(suffixes, z, [of_domains, of_hosts]),
        "all": _bounded(everything, z, [of_suffixes, of_domains, of_hosts]),
    }


def host_scores(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Reputation of every host with a labelled page.

    ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page; rows
    with a null in either count for nothing. Returns ``host``, ``n`` and ``bad``
    (labelled and bad pages), ``mean`` (posterior share of bad pages) and
    ``at_least`` (its lower bound, ``z`` posterior standard deviations below).
    """
    return _levels(outcomes, z)["host"].select("host", "n", "bad", "mean", "at_least")


def expected_scores(hosts: DataFrame, outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``mean`` and ``at_least`` as in ``host_scores`` for every ``host`` of ``hosts``, labelled or not.

    A host without labelled pages has the mean of the nearest level above it that has
    some. Its lower bound is further off, as hosts differ. Without any labels both are null.
    """
    found, levels = _with_levels(hosts.select("host")), _levels(outcomes, z)
    for level, scores in levels.items():
        scores = scores.select(level, F.struct("mean", "at_least").alias(f"by_{level}"))
        found = found.join(F.broadcast(scores) if level == "all" else scores, level, "left")  # all: one row
    nearest = F.coalesce(*(f"by_{level}" for level in levels))
    return found.select("host", nearest["mean"].alias("mean"), nearest["at_least"].alias("at_least"))


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), most_bad: float = 0.5, z: float = 1.645
) -> DataFrame:
    """Allow or block every row of ``pages`` by its ``url``.

    The longest fitting rule decides; without one, a host is blocked when the
    lower bound of its share of bad pages exceeds ``most_bad``. Hosts without
    labelled pages are judged by their domain, suffix or all pages. A url that is
    null or names no host is allowed: there is no evidence against it. Adds ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict``, ``bad_share`` and ``bad_share_at_least``, in place of
    input columns so named. Rows are never dropped or merged.
    """
    added = {"host", "path", "rule", "verdict", "bad_share", "bad_share_at_least"}
    judged = pages.drop(*(c for c in pages.columns if c.lower() in added)).withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    )
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the longest is asked first
        within = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        fits = within & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    # As a table, so that Spark knows its size: the pages need not move if it is small.
    scores = stored(expected_scores(judged.where("host != ''").select("host").distinct(), outcomes, z), "host-scores")
    scores = scores.select("host", F.col("mean").alias("bad_share"), F.col("at_least").alias("bad_share_at_least"))
    by_score = F.when(F.col("bad_share_at_least") > most_bad, "block").otherwise("allow")
    return judged.join(scores, "host", "left").withColumns({"rule": rule, "verdict": F.coalesce(verdict, by_score)})
