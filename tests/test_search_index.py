import math
from collections import Counter

import regex

from contrail.functions.stems import STOP_WORDS, russian_stem
from contrail.plans.search_index import build_index, count_terms, lists_of, search_index, search_terms, term_counts

TITLES = ["Беспроводные наушники", "Мышь беспроводная", "Игровая клавиатура", "The flight was delayed", "Flights and delays, flights", "Booking 24", None, "", "the and",
          "Flights and delays, flights", "word " * 50000 + "flight"]


# Words and stems from the sample vocabulary of the Snowball stemmer for Russian.
PUBLISHED = """вавиловка вавиловк вагнера вагнер вагоном вагон важная важн важнее важн важнейшие важн важнейшими важн важничал важнича важности важност
важностию важност важностью важност важных важн вазах ваз валандался валанда валериановых валерианов валерию валер валетами валет пава пав павел павел
павлиний павлин павлиньи павлин павлиньим павлин падает пада падай пада падаль падал падать пада падаю пада паденье паден падению паден падет падет
падут падут падучая падуч падчерицей падчериц падшая падш пазухи пазух палатах палат""".split()


def stems(text):
    words = [w.lower().replace("ё", "е") for w in regex.findall(r"[\p{L}\p{N}]+", text or "")]
    return [russian_stem(w) for w in words if w not in STOP_WORDS]


def test_stems_equal_the_published_ones():
    wrong = {w: (russian_stem(w), s) for w, s in zip(PUBLISHED[::2], PUBLISHED[1::2]) if russian_stem(w) != s}
    assert not wrong
    assert [russian_stem(w) for w in ("", "flights", "24", "мышь", "вв")] == ["", "flights", "24", "мыш", "вв"]


def test_index_rows_are_term_counts_by_document(spark, scratch):
    rows = [*enumerate(TITLES), (1, "Мыши, МЫШЬ и ёлки"), (None, "мышь")]  # one id occurs twice
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = Counter((term, i) for i, t in rows for term in stems(t))
    got = search_terms(spark, scratch).collect()
    assert len(got) == len(want) and {(r.term, r.doc_id): r.frequency for r in got} == want


def by_hand(rows, query):
    docs = [(i, Counter(stems(t))) for i, t in rows]
    mean, out = sum(sum(c.values()) for _, c in docs) / len(docs), []
    for i, c in docs:
        score = 0
        for term in set(stems(query)):
            df = sum(term in other for _, other in docs)
            if c[term]:
                score += math.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * c[term] * 2.2 / (c[term] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean))
        if score:
            out.append((-round(score, 9), i))
    return [(i, -s) for s, i in sorted(out)]


def test_inflected_forms_match_and_scores_equal_a_direct_computation(spark, scratch):
    rows = [(i // 2 * 2 if i == 9 else i, t) for i, t in enumerate(TITLES)]  # one id occurs twice
    build_index(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/index", buckets=8)
    find = lambda query: [(r.doc_id, round(r.score, 9)) for r in search_index(spark, f"{scratch}/index", query, 20).collect()]
    for query in ("беспроводные", "мыши", "delayed flight", "the FLIGHTS flight", "24 bookings", "и на", "", "unknown"):
        assert find(query) == by_hand(rows, query), query
    assert {i for i, _ in find("беспроводные")} == {0, 1}


def test_a_search_reads_only_its_own_lists(spark, scratch):
    build_index(spark.createDataFrame(list(enumerate(TITLES)), "doc_id long, text string"), f"{scratch}/index", buckets=8)
    lists = lists_of(spark, f"{scratch}/index", "flights")
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert regex.search(r"PartitionFilters: \[[^\]]*bucket", plan) and regex.search(r"PushedFilters: \[[^\]]*(EqualTo|In)\(term", plan)
    assert len({f.split("bucket=")[1].split("/")[0] for f in lists.select("*", "_metadata.file_path").toPandas()["file_path"]}) == 1


def test_an_empty_table_has_an_empty_index(spark, scratch):
    build_index(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/index")
    assert search_index(spark, f"{scratch}/index", "flight").count() == 0


def test_only_documents_that_share_an_id_are_added_up(spark, scratch):
    rows = [(1, "red red sky"), (1, "red"), (2, "red"), (None, "sky"), (None, "sky sky")]
    for name, part in (("all", rows), ("unique", rows[1:4])):
        docs = spark.createDataFrame(part, "doc_id long, text string")
        build_index(docs, f"{scratch}/{name}", buckets=4)
        counts = term_counts(spark, f"{scratch}/{name}", docs)
        got = {(r.term, r.doc_id): r.frequency for r in counts.collect()}
        final = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert ("Aggregate" in final) == (name == "all")
        assert got == ({("red", 1): 3, ("sky", 1): 1, ("red", 2): 1, ("sky", None): 3} if name == "all" else {("red", 1): 1, ("red", 2): 1, ("sky", None): 1})


def test_terms_are_counted_once_a_document(spark):
    rows = [(1, ["a", "a", "b", "c", "c", "c"]), (1, ["b"]), (2, []), (None, ["a", "a"])]
    counted = count_terms(spark.createDataFrame(rows, "doc_id long, terms array<string>"))
    assert counted.columns == ["doc_id", "length", "counts"]
    assert [(r.doc_id, r.length, [tuple(c) for c in r.counts]) for r in counted.collect()] == [
        (i, len(terms), sorted(Counter(terms).items())) for i, terms in rows]
    assert counted._jdf.queryExecution().executedPlan().toString().count("filter(") == 1
