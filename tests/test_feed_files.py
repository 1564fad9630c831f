import json
import os

from pyspark.sql import functions as F

from matchday.sources import feed_files, player_pages, tables
from matchday.sources import standings as feed
from tests.helpers import assert_same_rows


def test_standings_json_files_give_the_same_tables(spark, sf001, scratch):
    docs = tables.standings_docs(spark, sf001)
    path = os.path.join(scratch, "standings_json")
    docs.write.json(path)
    back = feed_files.read_standings_json(spark, path)
    assert_same_rows(feed.standings(back).collect(), feed.standings(docs).collect())


def test_standings_json_without_fetch_fields_uses_the_file(spark, sf001, scratch):
    docs = tables.standings_docs(spark, sf001).drop("fetch_id", "fetched_at").limit(3)
    path = os.path.join(scratch, "bare_json")
    docs.coalesce(1).write.json(path)
    back = feed_files.read_standings_json(spark, path).collect()
    assert len(back) == 3 and all(r.fetch_id is not None and r.fetched_at is not None for r in back)


def test_each_document_of_a_file_keeps_its_own_place(spark, scratch):
    entry = {"rank": 1, "team": {"id": 50, "name": "T"}, "points": 3}
    lines = [json.dumps({"errors": [], "response": [{"league": {"id": league, "season": 2021, "standings": [[entry]]}}]})
             for league in (1, 2, 3)]
    with open(os.path.join(scratch, "leagues.json"), "w", encoding="utf-8") as file:
        file.write("\n".join([*lines, '{"cut off', "not json"]))
    docs = feed_files.read_standings_json(spark, scratch)
    assert sorted(row.league_id for row in feed.standings(docs).collect()) == [1, 2, 3]
    assert feed.quarantined_documents(docs).count() == 2


def test_player_page_files_parse_like_stored_pages(spark, sf001, scratch):
    pages = tables.player_pages(spark, sf001)
    folder = os.path.join(scratch, "pages")
    rows = pages.dropDuplicates(["page_id"]).select("page_id", "body").collect()[:5]
    os.makedirs(folder)
    for r in rows:
        with open(os.path.join(folder, f"page-{r.page_id}.json"), "w", encoding="utf-8") as fh:
            fh.write(r.body.replace(",", ",\n", 1))
    back = feed_files.read_player_pages_json(spark, folder)
    assert back.count() == 5
    statuses = player_pages.classify_pages(back).groupBy("status").count().collect()
    want = player_pages.classify_pages(pages.filter(F.col("page_id").isin([r.page_id for r in rows])))
    assert sorted(tuple(s) for s in statuses) == sorted(
        tuple(s) for s in want.groupBy("status").count().collect()
    )
