"""Authors stored under several ids."""

from __future__ import annotations

import unicodedata
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pubmart.operators.components import components
from pubmart.session import Workspace


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """A name in composed Unicode form and lower case, with single blanks; null if nothing remains.

    Spark has no function for Unicode forms, hence the Arrow-batched helper.
    """
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()) or None, na_action="ignore")


def merge_author_ids(work: Workspace, authors: DataFrame) -> DataFrame:
    """One person for all author ids that share a name at some institution, directly or through others.

    Returns ``author_id``, the smallest id of the person (``person_id``) and
    how many ids the person has. Every id is linked to the smallest id with
    the same name and institution, not to all of them, so namesakes at a large
    institution stay few links.
    """
    named = authors.where("institution_id IS NOT NULL AND display_name <> ''").select("author_id", "institution_id", "display_name")
    named = named.distinct().select("author_id", "institution_id", comparable_name("display_name").alias("name"))
    named = work.put("names", named.where("name IS NOT NULL").distinct())
    first = named.groupBy("institution_id", "name").agg(F.min("author_id").alias("first"))
    links = named.join(first, ["institution_id", "name"]).where("author_id <> first").select("author_id", "first")
    roots = components(work, links).select(F.col("node").alias("author_id"), "root")
    people = authors.select("author_id").distinct().join(roots, "author_id", "left")
    people = work.put("people", people.select("author_id", F.coalesce("root", "author_id").alias("person_id")))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("person_ids"))
    return people.join(sizes, "person_id").select("author_id", "person_id", "person_ids")
