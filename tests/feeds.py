"""Builders of small feeds for tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pubmart import schemas

P = "https://ids.example/"


def inst(i, name=None, country=None):
    return {"id": P + i if i else None, "display_name": name, "ror": None, "country_code": country, "type": None}


def authorship(author, *institutions, name=None):
    return {"author": {"id": P + author if author else None, "display_name": name}, "institutions": list(institutions)}


def concept(c, name=None, level=None):
    return {"id": P + c, "display_name": name or c, "level": level}


def record(batch, pos, wid, title, *, year=None, date=None, cited=None, type_=None,
           authorships=None, concepts=None, refs=None, display_name=None):
    return {
        "batch_id": batch,
        "pos": pos,
        "id": wid,
        "title": title,
        "display_name": display_name,
        "publication_year": year,
        "publication_date": date,
        "cited_by_count": cited,
        "type": type_,
        "authorships": authorships,
        "concepts": concepts,
        "referenced_works": refs,
    }


def pages_for(records, last=None, empty=()):
    """Page rows for the batches of ``records``; ``last`` has no next cursor."""
    sizes = {}
    for r in records:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    batches = sorted(set(sizes) | set(empty))
    last = batches[-1] if last is None else last
    return [
        {
            "batch_id": b,
            "file_name": f"page-{b:09d}.json",
            "landed_at": dt.datetime(2026, 1, 5) + dt.timedelta(hours=b),
            "next_cursor": None if b == last else f"c{b}",
            "result_count": 0 if b in empty else sizes.get(b, 0),
        }
        for b in batches
    ]


def frames(spark, records, pages):
    return (
        spark.createDataFrame(records, schemas.RAW_RECORD),
        spark.createDataFrame(pages, schemas.FEED_PAGES),
    )


def golden():
    """The ten-record feed: re-deliveries, rejects and an author who moves twice."""
    north, south = inst("I1", "North"), inst("I2", "South")
    recs = [
        record(0, 0, P + "W1", "Alpha", year=2020, date="2020-03-01", cited=10, type_="article",
               authorships=[authorship("A1", north, inst("I9", "Nine")), authorship("A2"), authorship("A1", south)],
               concepts=[concept("C1"), concept("C1"), concept("C2")],
               refs=[P + "W2", P + "W1", P + "W3", P + "W404"]),
        record(0, 1, " W2 ", "Beta", year=2021, date="n/a", authorships=[authorship("A1", south)]),
        record(0, 2, None, "Ghost", authorships=[authorship("A9", inst("I9", "Nine"))]),
        record(0, 3, "W9", ""),
        record(1, 0, "W3", "Gamma", year=2019, date="2019-06-15", cited=5, type_="book",
               authorships=[authorship("A1", south), authorship("A2", inst("I1", "Renamed"))],
               concepts=[concept("C2")], refs=[P + "W1"]),
        record(1, 1, "W2", "Beta v2", year=2022, date="2022-01-05", cited=7, type_="article", concepts=[concept("C3")]),
        record(1, 2, "W2", "Beta v3", year=2022, date="2022-01-05", cited=3,
               authorships=[authorship("A3")], concepts=[concept("C1")]),
        record(2, 0, "W4", "Delta", cited=0, type_="article", authorships=[authorship("A1", north)], refs=[P + "W3"]),
        record(2, 1, "W5", "Epsilon", authorships=[None]),
        record(2, 2, "W6", "Zeta", year=2023),
    ]
    return recs, pages_for(recs)
