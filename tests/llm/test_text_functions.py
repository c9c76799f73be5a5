"""The per-text parts of the text operators, against brute-force versions and round trips. All texts are made up."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerpanel.llm import byte_bpe, exact_dedup, fingerprints, language_model, main_text, near_dedup, packing, secrets, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
ODD = st.text(st.sampled_from("ab dtrs'\n\t\x1c\x85\xa0　ÀéßŒ中12²½!?.—😀́"), max_size=60)


TOKENIZER = tokenizers.Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json"))
with open(RANKS, "rb") as _file, open(RANKS.replace(".tiktoken", ".json"), "rb") as _json:
    ADDED = byte_bpe.ByteBPE(_file.read(), packing.added_tokens(_json.read()))


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as f:
        return byte_bpe.ByteBPE(f.read())


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=ODD)
def test_encoding_equals_the_library_and_decodes_to_the_text(codec, reference, text):
    packed = codec.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)
    assert codec.decode(packed) == text.encode()


@settings(max_examples=300, deadline=None)
@given(text=ODD.filter(bool), chunk=st.integers(1, 9), overlap=st.integers(0, 7))
def test_stitched_chunks_have_the_pre_tokens_of_the_whole_text(codec, text, chunk, overlap):
    chunks = [(a, text[a:a + chunk + overlap], byte_bpe._starts(a, codec.pre_tokens(text[a:a + chunk + overlap])))
              for a in range(0, len(text), chunk)]
    assert codec.stitch(chunks) == codec.pre_tokens(text)


@settings(max_examples=100, deadline=None)
@given(lengths=st.lists(st.integers(1, 50), max_size=200))
def test_plan_holds_every_piece_once_and_no_sequence_overflows(lengths):
    histogram = np.bincount(lengths, minlength=51)
    plan = packing.plan_sequences(histogram)
    held = np.zeros(51, int)
    for content, copies in plan:
        assert sum(content) <= 50
        np.add.at(held, list(content), copies)
    assert (held == histogram).all()
    assert sum(c for _, c in plan) <= 2 * -(-sum(lengths) // 50) + 1


@given(data=st.binary(max_size=3000), repeat=st.integers(1, 30))
@settings(max_examples=50, deadline=None)
def test_chunks_join_to_the_text(data, repeat):
    chunks = exact_dedup.cut(data * repeat)
    assert b"".join(chunks) == data * repeat and all(0 < len(c) <= exact_dedup.MAX_CHUNK for c in chunks)


def test_fingerprints_follow_edits_and_tell_other_texts_apart():
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(500)]
    a, b = (" ".join(rng.choice(words, 600)) for _ in range(2))
    edited = a[:len(a) * 2 // 3] + b[:len(a) // 3]
    prints = [fingerprints.fingerprint(t) for t in (a, edited, b)]
    assert fingerprints.likeness(prints[0], prints[1]) > 0.5 > fingerprints.likeness(prints[0], prints[2])
    assert fingerprints.likeness(prints[0], prints[0]) == 1.0
    assert fingerprints.fingerprint("") == "0::" and fingerprints.likeness("0::", prints[0]) == 0.0


def test_fingerprints_cover_all_of_a_repetitive_text():
    rng = np.random.default_rng(4)
    for _ in range(300):
        words = ["".join(rng.choice(list("abcdefgh"), 4)) for _ in range(4)]
        text = " ".join(rng.choice(words[:3], 1500))
        edited = text[:5000] + (words[3] + " ") * 500
        own, after = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
        if len(own) > fingerprints.PIECES:  # texts without ends have a single letter, which can agree by chance
            assert fingerprints.likeness(own, after) < 0.95
        assert all(len(s) <= 2 * fingerprints.PIECES + 1 for s in own.split(":")[1:])


def test_simhash_counts_repeats_and_has_zero_for_no_words():
    assert near_dedup.simhash(b" \t\n") == 0
    assert near_dedup.simhash(b"One  two") == near_dedup.simhash(b"one two")
    assert near_dedup.simhash(b"a b c") != near_dedup.simhash(b"a b d")
    long = b"x y z " * 40_000  # more shingles than one block
    assert near_dedup.simhash(long) == near_dedup.simhash(b"x y z " * 300)


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert secrets.trigram_query("(cat|horse)[0-9]x") == [{"cat"}, {"hor", "ors", "rse"}]
    assert secrets.trigram_query("[0-9a-f]{32,}") is None
    assert secrets.trigram_query("(secret)?abcd") == [{"abc", "bcd"}]


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>x</title><script>var a="</p>"</script></head><body><header>Site</header><nav><a href=1>Menu</a></nav>
    <div id=content><h1>Title &amp; more</h1><p>First paragraph, with commas, long enough to count as text.<p>Second  one,
    with a <a href=2>link</a> in it, and some more words.<ul><li>item</ul></div>
    <div class="cookie-notice">We use cookies, as everybody does, sorry.</div><section id=comments><article><p>I disagree, strongly,
    with all of this, and more.</p></article></section><footer>(c)</footer>"""
    assert main_text.main_text(page) == ("Title & more\nFirst paragraph, with commas, long enough to count as text.\n"
                                         "Second one, with a link in it, and some more words.\nitem")
    for empty in ("", "<script>x", "<!-- x"):
        assert main_text.main_text(empty) == ""
    assert main_text.main_text("<div>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("start", ["<body>", "<body><div>", "<div>", "<b>", ""])
def test_main_text_does_not_need_the_end_tag_of_the_head(start):
    page = f"<html><head><meta charset=utf-8><title>x</title>\n<style>p {{}}</style>{start}Some text, long enough to count as a paragraph."
    assert main_text.main_text(page) == "Some text, long enough to count as a paragraph."


@pytest.mark.parametrize("tag", ["<a title=Bob's>", "<a title=5\">", "<a ' href=x>", "<a href=/it's/>", "<a title = 'a > b' \">",
                                 "<a title=\"a > 'b\">"])
def test_main_text_reads_stray_quotes_in_tags_as_browsers_do(tag):
    page = f"<p>See {tag}the page</a>, it's > all others, isn't it?</p><p>Yes.</p>"
    assert main_text.main_text(page) == "See the page, it's > all others, isn't it?\nYes."
    assert main_text.main_text("<p>See <a title='x>this</a> page.") == "See this page."


LONG = "A paragraph, with commas, that is long enough to count as text of the article."


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>{0}</article><div class=sidebar>Latest news</div></div>", "{0}"),
    ("<div class='sidebar-left page'><div><p>{0}<p>{0}</div><div class=sidebar>Latest news</div></div><div>Imprint</div>", "{0}\n{0}"),
    ("<div class='widget page'><article class='header post'><p>{0}</article></div><div class=comments><article><p>{0} No!</article></div>",
     "{0}"),
    ("<article><p>{0}<section id=related-work><h2 id=search-and-replies>Search</h2><p>{0}</section><div class=share>Share</div></article>",
     "{0}\nSearch\n{0}"),
    ("<article><p>{0}<section id=comments><article><p>{0} No!</article></section></article>", "{0}"),
    ("<div id=text><p>{0}</div><div id=comments><div class=comment><p>" + "{0}<p>" * 8 + "</div></div>", "{0}"),
    ("<main><p>{0}<p>{0}<div id=comments class=comments-area>" + "<p>{0}" * 8 + "</div></main>", "{0}\n{0}"),
    ("<article><p>{0}<div class=related-work><p>{0}<p>{0}<p>{0}</div><div class=newsletter><p>{0}</div></article>", "{0}\n{0}\n{0}\n{0}"),
    ("<p>{0}<div hidden><p>{0}</div>", "{0}"),
])
def test_main_text_takes_furniture_words_as_hints(page, text):
    assert main_text.main_text(page.format(LONG)) == text.format(LONG)


@pytest.mark.parametrize("page, text", [
    ("<h1>Title</h1><p>A lead.</p><div class=text><p>{0}<p>{0}<p>{0}</div><p>The end.</p>", "Title\nA lead.\n{0}\n{0}\n{0}\nThe end."),
    ("<div><a href=1>Home</a> <a href=2>News</a></div><p>A lead.</p><div><div class=text><p>{0}<p>{0}</div></div><p><a href=3>Next page</a></p>",
     "A lead.\n{0}\n{0}"),
    ("<div class=text><p>{0}<p>{0}</div><div><h2 id=search>Search</h2><p>It is short.</div><div class=comments><p>{0}</div>",
     "{0}\n{0}\nSearch\nIt is short."),
    ("Text with no element of its own.<div class=text><p>{0}<p>{0}</div><h2 id=related-work>Related work</h2><p>None.",
     "Text with no element of its own.\n{0}\n{0}\nRelated work\nNone."),
    ("<section><p>{0}<p>{0}</section><section id=related-work><p>{0}</section><section id=comments><p>No!</section>", "{0}\n{0}\n{0}"),
])
def test_main_text_keeps_the_text_beside_the_main_container(page, text):
    assert main_text.main_text(page.format(LONG)) == text.format(LONG)


LINKS = "<li><a href=1>One</a><li><a href=2>Two</a><li><a href=3>Three</a>"


@pytest.mark.parametrize("page, text", [
    ("<article><ul>{1}</ul><p>{0}<h2>Sources</h2><ul>{1}</ul></article>", "{0}\nSources\nOne\nTwo\nThree"),
    ("<article><p>{0}<table><tr><td><a href=1>One</a><td><a href=2>Two</a><td><a href=3>Three</a></table><p>{0}</article>",
     "{0}\nOne\nTwo\nThree\n{0}"),
    ("<article><p>{0}<ul>{1}</ul><ul>{1}</ul></article>", "{0}\nOne\nTwo\nThree"),
    ("<ul>{1}</ul><div class=text><p>{0}<p>{0}</div><h2>Sources</h2><ol>{1}</ol><div><ul>{1}</ul></div>",
     "{0}\n{0}\nSources\nOne\nTwo\nThree"),
    ("<ul>{1}</ul>", ""),
])
def test_main_text_tells_lists_of_links_from_menus(page, text):
    assert main_text.main_text(page.format(LONG, LINKS)) == text.format(LONG)


def test_toxicity_model_separates_texts_it_has_not_seen():
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    clean = [" ".join(rng.choice(words, 40)) for _ in range(600)]
    toxic = [t + " " + " ".join(rng.choice(["scum", "loser", "idiot"], 3)) for t in clean[:200]]
    model = toxicity.fit(toxic[:100], clean[200:500] + toxic[100:130], 0.1)
    assert np.mean([model.score(t) >= 0.5 for t in toxic[130:]]) > 0.95
    assert np.mean([model.score(t) >= 0.5 for t in clean[500:]]) < 0.05
    assert 0 <= model.score("") < 0.5 and toxicity.fit([], [], 0.1).score("x") == pytest.approx(0.1)


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(3)
    model = language_model.HMM(np.array([0.7, 0.3]), np.array([[0.9, 0.1], [0.4, 0.6]]),
                               rng.dirichlet(np.ones(4), 2).T)
    texts = [np.array([0, 3, 1, 2]), np.array([2]), np.array([1, 1])]
    for text, got in zip(texts, model.log10_likelihood(texts)):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]]
            for i, (state, seen) in enumerate(zip(path, text)):
                p *= (model.moves[path[i - 1], state] if i else 1) * model.emits[seen, state]
            total += p
        assert got == pytest.approx(np.log10(total))


def test_training_counts_equal_the_sum_over_all_paths(monkeypatch):
    rng = np.random.default_rng(6)
    model = language_model.HMM(np.array([0.6, 0.4]), np.array([[0.8, 0.2], [0.3, 0.7]]), rng.dirichlet(np.ones(3), 2).T)
    texts = [rng.integers(0, 3, n) for n in (7, 1, 4, 8)]
    starts, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in texts:
        paths = list(np.ndindex(*[2] * len(text)))
        shares = np.array([model.start[p[0]] * np.prod([model.moves[a, b] for a, b in zip(p, p[1:])])
                           * np.prod([model.emits[seen, state] for seen, state in zip(text, p)]) for p in paths])
        for path, share in zip(paths, shares / shares.sum()):
            starts[path[0]] += share
            for a, b in zip(path, path[1:]):
                moves[a, b] += share
            for seen, state in zip(text, path):
                emits[seen, state] += share
    for held in (4_096, 3, 1):  # also with states kept only now and then
        monkeypatch.setattr(language_model, "STEPS_HELD", held)
        for got, want in zip(model.expect(texts), (starts, moves, emits)):
            assert np.allclose(got, want)


@settings(max_examples=200, deadline=None)
@given(parts=st.lists(st.sampled_from(["<|endoftext|>", "<|endof", "text|>", " ", "\n\n", "é", "a b", "<|", "?"]), max_size=12),
       chunk=st.integers(1, 30))
def test_added_tokens_are_one_token_as_in_the_tokenizer_file(parts, chunk):
    text = "".join(parts)
    assert ADDED.encode(text) == np.array(TOKENIZER.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    if text:
        chunks = [(a, text[a:a + chunk + 15], byte_bpe._starts(a, ADDED.pre_tokens(text[a:a + chunk + 15]))) for a in range(0, len(text), chunk)]
        assert ADDED.stitch(chunks) == ADDED.pre_tokens(text)
    assert ADDED.decode(ADDED.encode(text)) == text.encode()


@pytest.mark.parametrize("page, text", [
    ("<body><form id=aspnetForm><div><p>{0}<p>{0}</div><input type=submit></form></body>", "{0}\n{0}"),
    ("<form action=x><article><h1>Title</h1><p>{0}</article></form>", "Title\n{0}"),
    ("<article><p>{0}<form class=signup><p>Your name, please: {0}</form><p>{0}</article>", "{0}\n{0}"),
    ("<div><p>{0}<p>{0}<form><label>Search this site, or all others</label></form></div>", "{0}\n{0}"),
    ("<article><header><div><h1>Title</h1></div><p>By a writer, who lives in a house.</p></header><p>{0}</article>", "Title\n{0}"),
    ("<header><h1>Site</h1></header><article><header><nav><h2>Menu</h2></nav><h1>Title</h1></header><p>{0}</article>", "Title\n{0}"),
])
def test_main_text_keeps_an_article_in_a_form_and_its_title(page, text):
    assert main_text.main_text(page.format(LONG)) == text.format(LONG)


def test_main_text_reads_unclosed_declarations_once():
    assert main_text.main_text("<p>" + LONG + "<!" * 200_000) == LONG
