"""Operators that compare documents, against plain Python versions."""

import collections
import random
import re

from commitlake.llm.main_text import blocks_of, main_text
from commitlake.llm.near_duplicates import near_duplicates, one_of_each
from commitlake.llm.repeated_passages import without_repeats
from commitlake.llm.tool_calls import linked_conversations


def test_near_duplicates_link_all_similar_sets(make_docs, odd_texts):
    rng = random.Random(3)
    originals = [[f"w{rng.randint(0, 300)}" for _ in range(rng.choice([6, 30, 90, 200]))] for _ in range(12)]
    texts = list(odd_texts)
    for words in originals:
        for edits in range(rng.randint(1, 14)):  # near copies on both sides of the limit
            copy = list(words)
            for _ in range(edits // 2):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 9999)}"
            texts.append(" ".join(copy).upper() if edits % 3 == 0 else "\n".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    docs = make_docs(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_go_and_the_rest_stays(make_docs, odd_texts):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 201, 420, 900)]
    texts = odd_texts + [text(rng.randint(0, 300)) + rng.choice(passages)[rng.randint(0, 3) :] + text(rng.randint(0, 300)) for _ in range(40)] + [passages[5]] * 3
    data = [(t or "").encode() for t in texts]
    count = collections.Counter(d[k : k + 200] for d in data for k in range(len(d) - 199))
    docs = make_docs(texts)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, d in enumerate(data):
        gone = {b for k in range(len(d) - 199) if count[d[k : k + 200]] > 1 for b in range(k, k + 200)}
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(d) if k not in gone)
        assert {b for s in got[i].spans or [] for b in range(s.start, s.end)} == gone
    assert without_repeats(docs.limit(0)).count() == 0


def test_marked_articles():
    page = """<body><nav>menu</nav><div class='ad x'>buy</div><article class="post has-comments"><h1>A &amp; B</h1><script>"</p>"</script>
    <p>one <b>t</b>wo<br>three<p>four <form>mail</form><!-- note --><div id=comments><article>reader</article></div></article><footer>end</footer>"""
    assert blocks_of(page) == ("A & B one two three four", [])
    assert blocks_of("") == (None, []) and blocks_of("a < b <") == (None, ["a < b <"])
    named = '<article><h2 id="social-impact">A</h2><div class="search-engine">B</div><p class="notice">C</p><div class="site-footer">D</div><div id="comment_list">E</div><h2 id="related-work">F</h2></article>'
    assert blocks_of(named) == ("A B C F", [])
    assert blocks_of("<article>cut sho")[0] == "cut sho" and blocks_of("<article></article>")[0] == ""


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    # made-up pages
    notice = "all rights reserved by the owners of this small made up site"
    page = lambda own: f"<html><body><div>{own}</div><div>{notice}</div></body></html>"
    rows = [(1, "http://a.example/1", page("first story here")), (2, "http://a.example/2", page("another tale entirely")), (3, "http://b.example/1", page("far away")), (4, None, None), (5, "http://a.example/3", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "first story here", 2: "another tale entirely", 3: f"far away {notice}", 4: "", 5: ""}


def test_copies_and_quotes_stay_on_pages_without_an_article(spark):
    # made-up pages
    quote = "a wise saying of more than eight words stands here in full"
    page = lambda *blocks: "".join(f"<div>{b}</div>" for b in blocks)
    copy = page("one story told twice under two different addresses of a host")
    rows = [(1, "http://a.example/1", copy), (2, "http://a.example/2", copy), (3, None, copy), (4, None, copy), (5, "http://b.example/1", page("left", quote)), (6, "http://b.example/2", page("right", quote))]
    rows += [(k, f"http://b.example/{k}", page(f"page {k}")) for k in range(7, 12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in (1, 2, 3, 4)} == {copy[5:-6]} and got[5] == f"left {quote}" and got[6] == f"right {quote}"


def test_marked_articles_lose_what_their_host_repeats(spark):
    # made-up pages: one notice inside every article, one heading and two quotes that recur, and near copies of one article
    notice = "all rights reserved by the owners of this small made up site"
    quote = "a wise saying of more than eight words stands here in full"
    own = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    page = lambda *blocks: "<body><article><h2>Summary</h2>" + "".join(f"<div>{b}</div>" for b in blocks) + "</article></body>"
    rows = [(k, f"http://a.example/{k}", page(own(k), notice, *[quote] * (k < 5))) for k in range(12)]
    rows += [(20, "http://a.example/20", rows[0][2])] * 2
    rows += [(k, f"http://b.example/{k}", page(own(0), own(1), f"copy {k}")) for k in range(30, 45)]
    rows += [(k, f"http://c.example/{k}", page(own(k), notice)) for k in range(50, 54)]
    got = sorted((r.page_id, r.text) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect())
    want = [(k, f"Summary {own(k)}" + f" {quote}" * (k < 5)) for k in range(12)] + [(20, f"Summary {own(0)} {quote}")] * 2
    want += [(k, f"Summary {own(0)} {own(1)} copy {k}") for k in range(30, 45)] + [(k, f"Summary {own(k)} {notice}") for k in range(50, 54)]
    assert got == want


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # a made-up conversation: calls out of order, a repeated result, a circle and a result without a call
    calls = [("b", "open", '{"page": {"$result": "a"}}'), ("a", "find", '{"n": 2, "q": "x"}'), ("c", "find", '{"n": "two", "z": 1}'), ("d", "open", '{"page": {"$result": "e"}}'), ("e", "open", '{"page": {"$result": "d"}}'), ("f", "fly", "{}"), ("g", "find", "[")]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 3, "tool", "late", None, "a"), (1, 2, "tool", "found", None, "a"), (1, 2, "tool", "lost", None, "zz"), (2, 2, "tool", "other", None, "b"), (None, None, None, None, None, None)]
    messages = spark.createDataFrame(rows * 2, "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    schemas = {"find": {"q": ("string", True), "n": ("number", False)}, "open": {"page": ("string", True)}}
    out = linked_conversations(messages, schemas)
    got = {r.call_id: r for r in out.where("name is not null").collect()}
    said = sorted((r.json, r.call_id or "", r.errors) for r in out.where("name is null").collect())
    assert out.count() == 13 and len(got) == 7 and said == [
        ('{"content":"hi","role":"user"}', "", []),
        ('{"content":"late","role":"tool"}', "a", ["repeated result"]),
        ('{"content":"lost","role":"tool"}', "zz", ["no call"]),
        ('{"content":"other","role":"tool"}', "b", ["no call"]),
        ('{"role":"assistant"}', "", ["no text"]),
        ("{}", "", ["no text"]),
    ]
    assert {k: got[k].step for k in "abcdefg"} == {"a": 0, "b": 1, "c": 0, "d": None, "e": None, "f": 0, "g": 0}
    assert got["a"].json == '{"call":{"arguments":{"n":2,"q":"x"},"id":"a","name":"find"},"result":"found"}'
    assert {k: got[k].errors for k in "abcfg"} == {
        "a": [], "b": ["no result"], "c": ["missing q", "n is no number", "unexpected z", "no result"], "f": ["unknown tool", "no result"], "g": ["arguments are no JSON object", "no result"]
    }
    assert not got["b"].answered and linked_conversations(messages.limit(0), schemas).count() == 0


def test_identifiers_used_again_keep_their_calls_and_results(spark):
    # a made-up conversation: each turn names its call c0, two calls have no identifier, and one result comes before any call
    call = lambda name, q: (name, "find", f'{{"q": {q}}}')
    rows = [
        (1, 0, "tool", "early", None, "c0"), (1, 1, "assistant", "x", [call("c0", '"one"')], None), (1, 2, "tool", "first", None, "c0"),
        (1, 3, "assistant", "y", [call("c0", '{"$result": "c0"}'), call(None, '"two"'), call(None, '"two"')], None), (1, 3, "tool", "second", None, "c0"), (1, 4, "tool", None, None, None),
        (1, None, "assistant", "z", [call("n", '"three"')], None), (1, None, "tool", "third", None, "n"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, calls array<struct<id:string,name:string,arguments:string>>, call_id string")
    out = linked_conversations(messages, {"find": {"q": ("string", True)}}).collect()
    calls = sorted((r.turn or 0, r.call_id or "", r.step, r.errors, r.json.partition('"result":')[2][-9:]) for r in out if r.name)
    assert calls == [(0, "n", 0, [], '"third"}'), (1, "c0", 0, [], '"first"}'), (3, "", 0, ["no identifier", "no result"], ""), (3, "", 0, ["no identifier", "no result"], ""), (3, "c0", 1, ["repeated identifier"], '"second"}')]
    assert sorted((r.turn, r.json, r.errors) for r in out if not r.name and r.errors) == [(0, '{"content":"early","role":"tool"}', ["no call"]), (4, '{"role":"tool"}', ["no call", "no text"])]
