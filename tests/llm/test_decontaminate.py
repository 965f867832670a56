"""Benchmark questions in documents: copies, changed values, near misses and odd rows."""

from __future__ import annotations

from heliokit.llm.decontaminate import contamination_report, find_benchmark

# Invented questions and texts, made up for these tests.
QUESTION = "In the morning Tom buys 12 apples for 30 cents each and gives 5 of them to Ann. How much did Tom spend on 12 apples?"
ITEMS = [(1, QUESTION, None), (2, "Too short to find", None), (3, None, None), (None, QUESTION, None),
         (4, "the river rises slowly behind the old mill while everyone sleeps through the storm until dawn", "x")]


def found(spark, rows) -> set:
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id string, slots int")
    return {(r.doc_id, r.item_id) for r in
            find_benchmark(documents, spark.createDataFrame(ITEMS, "item_id long, text string, share string")).collect()}


def test_copies_and_changed_values(spark):
    other = QUESTION.replace("Tom", "Lea").replace("12", "44").replace("30", "7").replace("Ann", "Bob").replace("cents", "euros")
    inconsistent = QUESTION.replace("Tom spend", "Kim spend").replace("on 12", "on 99")
    rows = [(10, f"Before it stands this.\n{QUESTION} And more text after it.", None, 1), (11, other, None, 1),
            (12, inconsistent, None, 1), (13, "Nothing of the kind is said in this text about apples or rivers at all.", None, 1),
            (14, None, None, None), (15, "", None, None), (16, ITEMS[-1][1].replace("slowly", "quickly") * 1, None, None),
            (10, "another row of the same id", None, None), (None, QUESTION, None, None)]
    assert found(spark, rows + rows[:1]) == {(10, 1), (11, 1), (16, 4), (None, 1)}


def test_values_that_coincide(spark):
    item = "A farmer puts 3 apples and 5 pears into the basket, then sells them for 20 cents or 2 dollars at the market."
    text = item.replace("3", "4").replace("5", "4").replace("cents", "euros").replace("dollars", "euros")
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_benchmark(documents, items).collect()] == [(1, 1)]


def test_names_at_the_start_of_sentences(spark):
    # Word problems made up for this test.
    problems = ["{a} has {x} apples. {b} has {y} apples. {a} gives {b} {z} apples. How many apples does {b} have now?",
                "{a} walks {x} miles to school every day. {b} walks {y} miles less than {a}. How far does {b} walk in {z} days?",
                "{b} reads {x} pages before lunch. After lunch {b} reads {y} more. {a} reads {z} pages in total. Who reads more?"]
    fill = lambda text, *values: text.format(**dict(zip("abxyz", values)))
    items = [(i, fill(p, "Tom", "Ann", 3, 5, 2)) for i, p in enumerate(problems)]
    names = [("Lea", "Bob", 14, 6, 9), ("Kim", "Max", 7, 8, 4), ("Eva", "Jon", 21, 30, 11), ("Sue", "Tim", 2, 2, 2)]
    rows = [(10 * j + i, "It began so. " + fill(p, *v) + " That was all.") for j, v in enumerate(names) for i, p in enumerate(problems)]
    clean = [(1000, "Rain has fallen since noon. Nobody has seen the sun. The wind gives the trees no rest. How many hours does it last?"),
             (1001, "Apples ripen late. Lea has a garden. Bob walks home every day after school and reads before lunch.")]
    got = find_benchmark(spark.createDataFrame(rows + clean, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i % 10) for i, _ in rows}


def test_short_items_and_items_without_a_template(spark):
    items = [(1, "What is 12 times 7?"), (2, "NAME THE LARGEST RIVER OF THE OLD WORLD"), (3, "12 7 19 4 88 23 5 61"), (4, " \n"), (5, None)]
    rows = [(i, f"Some words before. {text} And some after it.") for i, text in items] + [(9, "What is 13 times 7? 12 7 19 5 88 23 6 61")]
    found = find_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 2), (3, 3)}


def test_no_rows(spark):
    assert found(spark, []) == set()
    documents = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    assert find_benchmark(documents, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_report_finds_every_whole_copy(spark, sf001):
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    documents = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    want = {(d.doc_id, i.item_id) for d in documents for i in items if i.text in (d.text or "")}
    got = {(r.doc_id, r.item_id): r.share for r in contamination_report(spark, sf001).collect()}
    words = {i.item_id: set(i.text.split()) for i in items}
    texts = {d.doc_id: set(d.text.split()) for d in documents}
    assert want <= got.keys()
    assert all(len(words[i] & texts[d]) >= 0.5 * len(words[i]) for d, i in got.keys() - want)
