"""Analytics over the stored user table: where users live, who provides their email, when they joined,
how old they are, how their postcodes look, and which ids are probably the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions.text import country_of_address, email_domain, iso_year, normalize_handle, postcode_shape
from ingestflow.operators.graph import connected_components
from ingestflow.operators.messages import ORDER
from ingestflow.operators.tables import latest_by_key
from ingestflow.plans import profiles as P

AGE_REFERENCE_DATE = "2026-04-01"  # ages are whole years completed on this date
AGE_BAND_WIDTH = 10
AGE_BAND_OPEN_FROM = 90  # '90+' collects everyone from this age on


def gender_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per (country from the end of the address, gender as stored)."""
    u = P.stored_users(spark, folder)
    return u.groupBy(country_of_address(F.col("address")).alias("country"), F.col("gender")).agg(
        F.count(F.lit(1)).alias("users"))


def email_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per lower-cased email domain (NULL for missing or malformed emails)."""
    u = P.stored_users(spark, folder)
    return u.groupBy(email_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("users"))


def registration_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored users per registration year (NULL when the date is not ISO text)."""
    u = P.stored_users(spark, folder)
    return u.groupBy(iso_year(F.col("registered_date")).alias("year")).agg(F.count(F.lit(1)).alias("users"))


def age_band(dob: F.Column, on: str = AGE_REFERENCE_DATE) -> F.Column:
    """``0-9`` .. ``80-89``, ``90+``, or ``unknown`` (no valid YYYY-MM-DD date, or born after ``on``)."""
    head = F.substring(dob, 1, 10)
    born = F.when(head.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))
    ref = F.lit(on).cast("date")
    years = F.year(ref) - F.year(born) - F.when(
        (F.month(born) > F.month(ref)) | ((F.month(born) == F.month(ref)) & (F.dayofmonth(born) > F.dayofmonth(ref))),
        1).otherwise(0)
    low = (F.floor(years / AGE_BAND_WIDTH) * AGE_BAND_WIDTH).cast("int")
    band = F.when(years >= AGE_BAND_OPEN_FROM, F.lit(f"{AGE_BAND_OPEN_FROM}+")).otherwise(
        F.concat(low.cast("string"), F.lit("-"), (low + AGE_BAND_WIDTH - 1).cast("string")))
    return F.when(born.isNull() | (years < 0), F.lit("unknown")).otherwise(band)


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles per age band, from the date of birth of each id's latest valid message."""
    v = P.valid_messages(spark, folder, ["id", "dob"])
    latest = latest_by_key(v.select("id_norm", "dob", *ORDER), "id_norm", ORDER, columns=["dob"])
    return latest.groupBy(age_band(F.col("dob")).alias("band")).agg(F.count(F.lit(1)).alias("users"))


def postcode_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored postcodes per (country, shape), with the shortest length in each group."""
    u = P.stored_users(spark, folder)
    shape = postcode_shape(F.col("post_code"))
    return u.groupBy(country_of_address(F.col("address")).alias("country"), shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("users"), F.min(F.length("post_code")).cast("int").alias("min_length"))


def username_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised usernames held by two or more stored ids."""
    u = P.stored_users(spark, folder).select("id", normalize_handle(F.col("username")).alias("username"))
    g = u.filter(F.col("username").isNotNull()).groupBy("username").agg(
        F.countDistinct("id").alias("ids"), F.min("id").alias("min_id"))
    return g.filter(F.col("ids") >= 2)


def duplicate_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ids linked, transitively, through a shared normalised email or username.

    Each shared value links its ids to the smallest of them (a star, not all pairs); connected components
    of those links are the groups. One row per id in a group of two or more.
    """
    u = P.stored_users(spark, folder).select("id", "email", "username")
    stars = []
    for attr in ("email", "username"):
        vals = u.select("id", normalize_handle(F.col(attr)).alias("v")).filter(F.col("v").isNotNull())
        hub = vals.groupBy("v").agg(F.min("id").alias("hub"))
        stars.append(vals.join(hub, on="v").select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    edges = stars[0].unionByName(stars[1])
    comp = connected_components(edges, "src", "dst")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, on="component").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), F.col("group_size").cast("long"))


# Reference statements (DuckDB dialect) stating what the jobs above return, used to test them.
GENDER_BY_COUNTRY_SQL = """
SELECT CASE WHEN strpos(address, ', ') > 0 THEN string_split(address, ', ')[-1] END AS country,
       gender, count(*) AS users
FROM created_users GROUP BY 1, 2
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT CASE WHEN strpos(e, '@') > 0 AND string_split(e, '@')[-1] <> '' THEN lower(string_split(e, '@')[-1]) END
         AS domain,
       count(*) AS users
FROM (SELECT trim(email) AS e FROM created_users) GROUP BY 1
"""

REGISTRATION_COHORTS_SQL = """
SELECT CASE WHEN regexp_matches(registered_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(substr(registered_date, 1, 4) AS INTEGER) END AS year,
       count(*) AS users
FROM created_users GROUP BY 1
"""

POSTCODE_SHAPES_SQL = """
SELECT country, shape, count(*) AS users,
       CASE WHEN shape = 'missing' THEN NULL ELSE min(length(post_code)) END AS min_length
FROM (
  SELECT CASE WHEN strpos(address, ', ') > 0 THEN string_split(address, ', ')[-1] END AS country,
         CASE WHEN post_code IS NULL THEN 'missing'
              WHEN regexp_full_match(post_code, '0[0-9]*') THEN 'leading_zero'
              WHEN regexp_full_match(post_code, '[0-9]+') THEN 'digits'
              WHEN regexp_full_match(post_code, '[A-Za-z0-9]+( [A-Za-z0-9]+)*')
                   AND regexp_matches(post_code, '[A-Za-z]') THEN 'alnum'
              ELSE 'other' END AS shape,
         post_code
  FROM created_users)
GROUP BY 1, 2
"""

USERNAME_COLLISIONS_SQL = """
SELECT u AS username, count(DISTINCT id) AS ids, min(id) AS min_id
FROM (SELECT id, lower(trim(username)) AS u FROM created_users)
WHERE u IS NOT NULL AND u <> ''
GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""
