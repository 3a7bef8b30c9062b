"""People who hold several customer IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.groups import connected_groups
from strata.session import run_folder
from strata.sources.tables import read_parquet_table


def comparable(text: Column | str, spaces: bool = False) -> Column:
    """Text in lower case without outer white space, NULL if nothing is left; with ``spaces``, runs of them count as one."""
    c = F.regexp_replace(F.lower(text), r"^\s+|\s+$", "")
    c = F.regexp_replace(c, " +", " ") if spaces else c
    return F.when(c != "", c)


def similar_names(people: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of equal ``area`` whose ``name`` differs in one character at most.

    Two names of equal length differ in one character exactly if they agree without the
    character at some place. A name is another one plus a character exactly if it equals
    that one without it. So names meet under their own text and under each of their
    shortened texts, and every meeting is a link: no pair needs to be tried out. Equal names are one, so
    a meeting holds no more names than there are letters to differ in.
    """
    names = people.groupBy("area", "name").agg(F.min("customer_id").alias("id"))
    places = F.sequence(F.lit(1), F.char_length("name"))
    without = lambda i: F.concat(F.substring("name", 1, i - 1), F.substring(F.col("name"), i + 1, F.char_length("name")))
    shorter = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("text"), F.lit(False).alias("whole")))
    inserted = F.transform(F.array_distinct(F.transform(places, without)),
                           lambda t: F.struct(F.lit(0).alias("place"), t.alias("text"), F.lit(False).alias("whole")))
    own = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("text"), F.lit(True).alias("whole")))
    met = names.select("area", "id", F.explode(F.concat(own, inserted, shorter)).alias("key")).select("area", "id", "key.*")
    meeting = Window.partitionBy("area", "place", "text")
    # under place 0 all are linked to the name that is the text itself, if there is one
    centre = F.when(F.col("place") > 0, F.min("id").over(meeting)).otherwise(F.min(F.when(F.col("whole"), F.col("id"))).over(meeting))
    between = met.select(F.col("id").alias("a"), centre.alias("b")).filter("a <> b").distinct()
    same = people.join(names, ["area", "name"]).select(F.col("customer_id").alias("a"), F.col("id").alias("b"))
    return between.union(same.filter("a <> b"))


def customer_identities(signups: DataFrame) -> DataFrame:
    """Every customer_id with its person: person_id, the smallest of that person's IDs, and ids, their number.

    Rows belong to one person if their emails are equal, or if they agree in the first five
    characters of the postal code and their names are alike; chains count. Case and outer white space
    don't matter, and empty values match nothing. Rows without an ID are left out.
    """
    spark, folder = signups.sparkSession, run_folder(signups.sparkSession, "identities")
    signups.filter("customer_id <> ''").select(
        "customer_id", comparable("email").alias("email"), comparable("customer_name", spaces=True).alias("name"),
        F.when(F.trim("postal_code") != "", F.substring("postal_code", 1, 5)).alias("area")).distinct().write.parquet(folder)
    people = spark.read.parquet(folder)
    first = people.dropna(subset=["email"]).groupBy("email").agg(F.min("customer_id").alias("b"))
    emails = people.join(first, "email").select(F.col("customer_id").alias("a"), "b").filter("a <> b")
    groups = connected_groups(emails.union(similar_names(people.dropna(subset=["name", "area"]))))
    persons = people.select("customer_id").distinct().join(groups.withColumnRenamed("member", "customer_id"), "customer_id", "left")
    persons = persons.select("customer_id", F.coalesce("first", "customer_id").alias("person_id"))
    return persons.join(persons.groupBy("person_id").agg(F.count("*").alias("ids")), "person_id").select("customer_id", "person_id", "ids")


def customer_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who signed up more than once."""
    return customer_identities(read_parquet_table(spark, data_dir, "raw_signups"))
