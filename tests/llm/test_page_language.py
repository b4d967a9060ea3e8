"""Languages of made-up pages where one kind of evidence decides."""

from rillflow.llm import page_language as p

TEXT = {"en": "the weather this morning was rather good and they went out",
        "de": "das Wetter heute morgen war ziemlich gut und sie gingen hinaus"}


def test_each_evidence_decides(spark):
    labelled = spark.createDataFrame([(f"{t} {i}", k) for k, t in TEXT.items() for i in range(50)] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    page = lambda text, lang="": f"<html{lang}><head><style>the and this</style></head><body><p>{text}</p></body></html>"
    rows = [(i, "http://news.site.com/a", page(TEXT["de"])) for i in range(100, 130)] + [
        (1, "http://a.com/x", page(TEXT["en"], ' lang="de"')),  # text against markup
        (2, "http://b.com/x", page("", ' lang="de"')),  # markup alone
        (3, "http://c.de/x", page("")),  # suffix alone
        (4, "http://news.site.com/b", page("42")),  # host alone
        (5, "http://blog.site.com/b", page("42")),  # domain of the host
        (6, None, None), (7, "", ""), (7, "", ""), (8, "no address", page(TEXT["en"]))]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, lang string")
    found = {r.page_id: r for r in p.page_languages(pages, labelled).collect()}
    assert len(found) == 38 and p.page_languages(pages, labelled).count() == len(rows)
    assert [found[i].lang for i in (1, 2, 3, 4, 5, 8, 100)] == ["en", "de", "de", "de", "de", "en", "de"]
    assert found[100].confidence > 0.99 > found[5].confidence
    assert p.page_languages(pages.limit(0), labelled).count() == 0
    assert {r.lang for r in p.page_languages(pages, labelled.limit(0)).collect()} == {None}


def test_held_out_pages(spark, sf001):
    """The texts of pages are in the language that their markup declares, so leave that out."""
    import re
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    truth = {r.page_id: re.search('lang="(..)"', r.html)[1] for r in pages}
    bare = spark.createDataFrame([(r.page_id, r.url, r.html.replace("<html lang=", "<html data=")) for r in pages],
                                 "page_id long, url string, html string")
    found = p.page_languages(bare, spark.read.parquet(f"{sf001}/documents.parquet")).collect()
    assert sum(truth[r.page_id] == r.lang for r in found) > 0.95 * len(truth)
