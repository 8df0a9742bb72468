"""The corpus pipeline leaves what it keeps as it came. All documents are made up for the test."""

import random

import pytest

import corpus_pipeline
from tillroll.llm import html_text

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, score string, clauses int, found string, starts int, "
    "ends string, document string, block2 string"
)


@pytest.fixture(scope="module")
def folder(spark, scratch):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    some = lambda n: " ".join(word() for _ in range(n))
    passage, item = some(60), some(20)
    texts = {i: some(80) for i in range(30)}
    texts[30] = texts[3]  # a copy
    texts[31], texts[32] = f"{some(40)} {passage}", f"{passage} {some(40)}"  # the second one repeats the first one's passage
    texts[33] = f"{some(20)} {item}"  # benchmark text
    texts[34] = "You are a stupid idiot. I hate you, you moron. " * 3
    rows = [(i, t, "en", f"s{i % 3}", len(t), f"score {i}", i, "found", -i, "ends", "document", "b") for i, t in texts.items()]
    root = f"{scratch}/corpus"
    spark.createDataFrame(rows + rows[:5] + rows[31:34] + rows[-1:], COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i == 34)) for i in range(35)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, {r[0]: r for r in rows}, passage


def test_kept_rows_come_out_once_and_unchanged(spark, folder):
    root, rows, passage = folder
    out = corpus_pipeline.run(spark, root).select(*[c.split()[0] for c in COLUMNS.split(", ")]).collect()
    kept = {}
    for row in out:
        kept.setdefault(row.doc_id, []).append(tuple(row))
    assert set(kept) == set(range(30)) | {31, 32}
    for key, found in kept.items():
        assert len(found) == (2 if key < 5 or key in (31, 32) else 1), key
        expected = rows[key]
        if key == 32:
            text = expected[1].replace(passage, "")
            expected = (key, text, *expected[2:4], len(text), *expected[5:])
        assert set(found) == {expected}


BODY = "<h1>Title of it</h1><p>" + "Some long text of the page goes on here. " * 5 + "</p>"
LINES = ["Title of it", ("Some long text of the page goes on here. " * 5).strip()]


@pytest.mark.parametrize("page", [
    f'<div class="page-with-sidebar">{BODY}<div class="sidebar">More to read</div></div>',
    f'<div class="site right-sidebar"><article>{BODY}</article><div class="right-sidebar">More to read</div></div>',
    f"<article>{BODY}<button>Press</button><select><option>One</select><textarea>Type</textarea></article>",
    f'<article>{BODY}</article><div class="comments">{"<p>A reader has very much to say about it.</p>" * 30}</div>',
])
def test_names_and_forms_on_pages(page):
    assert html_text.content_lines(page) == LINES


def test_hidden_parts_do_not_break_a_paragraph():
    page = "<article><p>One <script>x()</script>line <svg><text>no</text></svg>only.</p><p>Two</p></article>"
    assert html_text.content_lines(page) == ["One line only.", "Two"]
