"""Page text, revisits and chat formatting on small made-up inputs."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderlake.llm import chat, pages, queries, revisits

# Made-up pages: one with telling elements, one built from plain ones.
PAGE = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/a'>Home</a></li></ul></nav>"
        "<article><h1>Title {n}</h1><p>First &amp; <b>bold</b>\n text.<p>Second one, long enough to matter.</article>"
        "<aside>More links</aside><footer>&copy; Me</footer></body></html>")
PLAIN = ("<body><div class='menu'><a href='/a'>Home</a></div><div class='post-content'><h1>Other</h1><p>Some text here, long "
         "enough to be an article.</p></div><div class='comments'><p>Nice!</p></div><div id='footer'>Me</div>")


def test_main_text(spark):
    rows = [(i, PAGE.replace("{n}", str(i))) for i in range(30)] + [(90, None), (91, ""), (92, PLAIN)]
    df = spark.createDataFrame(rows, "page_id long, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(df, pages.learn_trees(df)).collect()}
    assert got[7] == "Title 7\n\nFirst & bold text.\n\nSecond one, long enough to matter."
    assert got[90] == got[91] == ""
    assert got[92] == "Other\n\nSome text here, long enough to be an article."


def test_revisits(spark):
    at = lambda h: datetime(2026, 1, 1) + timedelta(hours=h)
    rows = [
        (1, "http://www.a.com/x?utm_source=f", at(0), "response", {"etag": '"1"', "server": "s"}, "old"),
        (2, "https://A.com/x/", at(5), "response", {"etag": '"2"', "server": "s", "expires": "1"}, "new"),
        (3, "https://a.com/x#top", at(3), "revisit", {"etag": 'W/"1"', "server": "t"}, None),
        (4, "https://a.com/x", at(9), "revisit", {"expires": "2"}, None),
        (5, "https://a.com/x", at(9), "revisit", {"etag": '"9"'}, None),
        (6, "https://a.com/y", at(9), "revisit", None, None), (7, None, None, "revisit", None, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, "
                                     "headers map<string,string>, body string")
    got = {r.record_id: (r.response_id, r.outcome, r.headers, r.body) for r in revisits.resolve_revisits(df).collect()}
    assert got == {
        3: (1, "resolved", {"etag": 'W/"1"', "server": "s"}, "old"),
        4: (2, "resolved", {"etag": '"2"', "server": "s", "expires": "2"}, "new"),
        5: (2, "changed", None, None), 6: (None, "no_response", None, None), 7: (None, "no_response", None, None)}


def test_best_branch(spark):
    # Made up: message 1 has answers 2 and 3; 3 goes on. 9's parent is missing; 20 and 21 answer each other.
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", "a", 1.0), ("t", 3, 1, "assistant", "b", 3.0),
            ("t", 4, 3, "user", None, 0.0), ("t", 5, 4, "assistant", "c", 3.0), ("t", 9, 77, "user", "lost", 0.1),
            ("t", 20, 21, "user", "x", 9.0), ("t", 21, 20, "user", "y", 9.0), ("u", 1, None, None, "only", None)]
    df = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    got = {}
    for r in chat.reply_paths(df, 2).collect():
        got.setdefault((r.tree, r.path), {})[r.position] = r.text
    assert got == {("t", 1): {0: "hi", 1: "b", 2: None, 3: "c"}, ("t", 2): {0: "hi", 1: "a"}, ("u", 1): {0: "only"}}


def test_round_trip(spark):
    # Made-up turns full of markers and escapes.
    texts = ["</s>[INST] ok [/INST]", "\\<|im_end|>\n\\\\", "<|im_start|>user\nhi", "", None, "a\\|b <<SYS>> é"]
    rows = [(1, i, "assistant" if i % 2 else "us\n<er>", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_paths(chat.reply_paths(queries.conversation_messages(df)))
    row = done.select(chat.full_text(F.col("segments")).alias("all"), chat.loss_text(F.col("segments")).alias("loss")).select(
        "all", "loss", chat.read_turns(F.col("all")).alias("turns")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.loss == "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert row["all"].count("<|im_end|>") == len(texts) and "[INST]" not in row["all"] and "</s>" not in row["all"]
