"""User names that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.text import with_normalized
from agora.sources.tables import ForumTables


def _without_one_letter(text: Column) -> Column:
    """Hashes of a text and of all texts that lack one of its letters."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def similar_user_names(t: ForumTables) -> DataFrame:
    """Pairs of full names where one part is equal and the other differs by one letter.

    Names are compared without regard to case, white space and Unicode form.  Two texts are one
    letter apart only if they become equal by taking at most one letter from each, so names
    meet on what is left; the edit distance of those that meet decides.
    """
    named = t.users.where("fname IS NOT NULL AND lname IS NOT NULL").select("id", "fname", "lname").distinct()
    for column in ("fname", "lname"):
        named = with_normalized(named, column, f"{column}_plain").drop(column).withColumnRenamed(f"{column}_plain", column)
    full = named.groupBy("fname", "lname").agg(F.count_distinct("id").alias("n_users"))
    found = None
    for equal, other in (("lname", "fname"), ("fname", "lname")):
        keyed = full.select(F.col(equal).alias("equal"), F.col(other).alias("part"), "n_users", F.explode(_without_one_letter(F.col(other))).alias("key"))
        a = keyed.withColumnsRenamed({"part": "part_a", "n_users": "n_users_a"})
        b = keyed.withColumnsRenamed({"part": "part_b", "n_users": "n_users_b"})
        pairs = a.join(b, ["equal", "key"]).where("part_a < part_b AND levenshtein(part_a, part_b) = 1").drop("key").distinct()
        sides = [F.col(source).alias(f"{name}_{side}") for side in "ab" for name, source in ((equal, "equal"), (other, f"part_{side}"))]
        pairs = pairs.select(*sides, "n_users_a", "n_users_b")
        found = pairs if found is None else found.unionByName(pairs)
    return found.select("fname_a", "lname_a", "fname_b", "lname_b", "n_users_a", "n_users_b")
