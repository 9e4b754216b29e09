"""Spans, quality measures, licences and page text against plain rules; all secrets and personal data are made up."""

import base64
import gzip
import hashlib
import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from vulnforge.llm import licenses, pages, personal_data, quality, secret_scan

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


@settings(deadline=None, max_examples=400)
@given(st.text(st.sampled_from(list("a1@.-_ +25")), max_size=40))
def test_emails_and_addresses_match_their_patterns(text):
    assert personal_data.emails(text) == [m.span() for m in EMAIL.finditer(text)]
    small = [m.span() for m in ADDRESS.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    assert personal_data.ip_addresses(text) == small


def test_checksums_and_context():
    text = "Card 4111 1111 1111 1111, wrong 4111 1111 1111 1112, call +1 (202) 555-0143, IBAN DE89 3704 0044 0532 0130 00"
    found = personal_data.find_personal_data(text)
    assert [(kind, value) for kind, _, _, value, _, _ in found] == [
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"), ("iban", "DE89 3704 0044 0532 0130 00")]
    assert all(score > personal_data.START_SCORES[kind] for kind, _, _, _, score, _ in found)


@settings(deadline=None, max_examples=300)
@given(st.sampled_from(sorted(personal_data.IBAN_LENGTHS)), st.randoms(use_true_random=False), st.booleans(), st.sampled_from(["", " BIC", " A1B2 C3D4", ".", "X"]))
def test_account_numbers(country, choose, is_spaced, behind):
    """Made-up numbers of every country, their check digits computed here."""
    body = "".join(choose.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=personal_data.IBAN_LENGTHS[country] - 4))
    rest = int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97
    number = f"{country}{98 - rest:02d}{body}"
    wrong = f"{country}{(98 - rest + 1) % 100:02d}{body}"
    for written, is_valid in ((number, behind != "X"), (wrong, False)):
        shown = " ".join(written[k : k + 4] for k in range(0, len(written), 4)) if is_spaced else written
        assert ((3, 3 + len(shown)) in personal_data.accounts(f"to {shown}{behind}")) == is_valid


def test_scores_reach_the_result(spark, tmp_path):
    # The addresses are made up for the test.
    rows = [(1, "mail: e-mail a@b.example, then nothing that names what follows, for quite a while, up to here: 10.0.0.1"), (2, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.personal_data_digests(spark, str(tmp_path)).collect()}
    assert got[1].spans.count(":") == 4 and got[1].scores == [1.0, 0.5] and got[2].scores == [] and got[2].spans == ""


def test_long_texts_stay_linear():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 200_000, "token " * 30_000):
        personal_data.find_personal_data(text)
        secret_scan.find_secrets(text)
        quality.measure(text)


def held(encoded: str, first: int, last: int) -> tuple[int, int]:
    """The base64 characters, line breaks aside, that hold the bytes from first up to last."""
    places = [k for k, c in enumerate(encoded) if c not in "\r\n"]
    return places[first * 4 // 3], places[-(-last * 4 // 3) - 1] + 1


def test_secrets_behind_layers():
    plain = "password = hunter2hunter2"
    assert [(k, a, b, base) for k, a, b, _, _, base in secret_scan.find_secrets("x " + plain)] == [("assign", 2, 27, True)]
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    twice = base64.b64encode(("see " + packed).encode()).decode()
    escaped = "".join(f"%{c:02X}" for c in plain.encode())
    for hidden, (a, b) in {packed: (0, len(packed)), twice: held(twice, 4, 4 + len(packed)), escaped: (0, len(escaped))}.items():
        found = secret_scan.find_secrets(f"note: {hidden} end")
        assert [f[:4] for f in found] == [("assign", 6 + a, 6 + b, plain)]
    assert secret_scan.find_secrets("") == [] == secret_scan.find_secrets("token = short")


def test_all_secrets_of_a_blob_and_invalid_escapes():
    # The secrets are made up for the test.
    plain = b"password = hunter2hunter2 and token: abcdefgh12345"
    for raw, places in ((plain, [(0, 25), (30, 50)]), (gzip.compress(plain), None)):
        blob = base64.b64encode(raw).decode()
        want = [held(blob, *place) for place in places] if places else [(0, len(blob))] * 2
        assert [f[1:4] for f in secret_scan.find_secrets(blob)] == [(*want[0], "password = hunter2hunter2"), (*want[1], "token: abcdefgh12345")]
    assert [f[1:4] for f in secret_scan.find_secrets("caf%E9%20password%3Dhunter2hunter2")] == [(9, 34, "password=hunter2hunter2")]
    assert secret_scan.find_secrets("\\ud800\\u0041 \\ud83d\\ude00 %ff%fe") == []


def test_repeated_layers_are_found_at_every_place():
    # The password is made up for the test.
    packed = base64.b64encode(gzip.compress(b"password = hunter2hunter2")).decode()
    twice = base64.b64encode(("see " + packed).encode()).decode()
    text = f"{packed} and {packed}\n{packed}\n{twice} {twice}"
    places = [m.span() for m in re.finditer(re.escape(packed), text)]
    a, b = held(twice, 4, 4 + len(packed))
    places += [(m.start() + a, m.start() + b) for m in re.finditer(re.escape(twice), text)]
    assert len(places) == 5 and [f[1:3] for f in secret_scan.find_secrets(text) if f[0] == "assign"] == places


def test_wrapped_and_prefixed_base64():
    # The prose and the password are made up for the test.
    noise = " ".join(str(k * k) for k in range(60))
    secret = "password = hunter2hunter2"
    for before in range(40, 60):
        plain = f"{noise[:before]} {secret} {noise}"
        for raw in (plain.encode(), gzip.compress(plain.encode())):
            whole = base64.b64encode(raw).decode()
            for width in (64, 76):
                for end in ("\n", "\r\n"):
                    hidden = end.join(whole[k : k + width] for k in range(0, len(whole), width))
                    a, b = held(hidden, before + 1, before + 1 + len(secret)) if raw == plain.encode() else (0, len(hidden))
                    for prefix in ("note: ", "path/", "a-b_"):
                        start = len(prefix)
                        for text in (f"{prefix}{hidden} end", f"{prefix}{hidden}\nThe end"):
                            found = secret_scan.find_secrets(text)
                            assert ("assign", start + a, start + b, secret) in [f[:4] for f in found], text


def nested(choose, depth: int) -> tuple[str, list[tuple[int, int, str]]]:
    """A text of words, made-up tokens and encoded texts, and where each token is, built from the inside."""
    text, places = "", []
    for _ in range(choose.randint(1, 4)):
        kind = choose.choice(["word", "token", "url", "base64", "gzip"] if depth else ["word", "token"])
        if kind == "word":
            part, inside = choose.choice(["of", "caf\u00e9", "\U0001f600", "end."]), []
        elif kind == "token":
            part = "token=" + "".join(choose.choices("ghjkmnp", k=choose.randint(8, 12)))
            inside = [(0, len(part), part)]
        else:
            inner, found = nested(choose, depth - 1)
            inner = f"this is {inner} so far"
            found = [(len(inner[: a + 8].encode()), len(inner[: b + 8].encode()), value) for a, b, value in found]
            if kind == "url":
                part = "".join(f"%{c:02X}" for c in inner.encode())
                inside = [(3 * a, 3 * b, value) for a, b, value in found]
            else:
                part = base64.b64encode(inner.encode() if kind == "base64" else gzip.compress(inner.encode())).decode()
                inside = [(*(held(part, a, b) if kind == "base64" else (0, len(part))), value) for a, b, value in found]
        places += [(len(text) + a, len(text) + b, value) for a, b, value in inside]
        text += part + " "
    return text, places


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=False))
def test_random_nested_secrets(choose):
    text, places = nested(choose, 3)
    assert sorted({f[1:4] for f in secret_scan.find_secrets(text)}) == sorted(set(places)), text


def test_long_runs_with_separators_take_linear_time():
    run = "/".join(hashlib.sha512(str(k).encode()).hexdigest()[:75] for k in range(30_000)).translate(str.maketrans("0123456789", "GHIJKLMNOP"))
    began = time.process_time()
    secret_scan.find_secrets(run)
    assert time.process_time() - began < 20


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from("abc"), max_size=30))
def test_repeated_words(words):
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    assert quality.repeated_words(words) == len(covered)


def test_quality_ledger(documents):
    ledger = quality.quality_ledger(documents([(1, "one two three"), (2, None), (3, " ".join(f"w{k}" for k in range(50)))]))
    assert {r.doc_id: r.failed for r in ledger.collect()} == {1: 1, 2: 1, 3: 0}
    assert {r.rule: (r.failed, r.only_this) for r in quality.ablations(ledger, "base-1").collect()}["few_words"] == (2, 2)


def test_licences(documents):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated " \
             "documentation files (the Software), to deal in this Software without any restriction"
    rows = [(1, "Under the MIT License. x CC BY-NC under the mit license"), (2, None), (3, "under the mit"), (4, notice),
            (5, "Apache License, Version 2.0"), (5, "Apache License, Version 2.0")]
    got = {r.doc_id: r for r in licenses.licensed_documents(documents(rows)).collect()}
    assert tuple(got[1])[1:7] == (12, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit")
    assert tuple(got[2])[1:] == (0, 0, None, None, "", "", 0.0) and got[3].n_base == 0
    assert got[4].labels == "mit" and got[4].base_labels == "" and 0.7 <= got[4].score < 1
    assert got[5].n_base == 1
    assert licenses.licensed_documents(documents([])).count() == 0


def test_page_text():
    body = "<h1>Title &amp; more</h1><p>First, long <b>para</b>graph,\n with   commas, and words.<br>Next<p>Second one."
    html = f"""<html><head><title>no</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="ad">Buy now, please, do.</div>
      WRAP<div id="user-comments"><p>I disagree, strongly, with all of this, always.</div><footer>&copy; us</footer></body></html>"""
    want = "Title & more First, long paragraph, with commas, and words. Next Second one."
    for wrap in ("<article>%s</article>", '<div class="content">%s</div>', "<main><div>%s</div></main>"):
        assert pages.main_text(html.replace("WRAP", wrap % body)) == want
    assert pages.main_text("") == "" and pages.main_text("<p>only") == "only"


def test_page_text_in_sections():
    menu = "<ul><li><a href=a>Home</a><li><a href=b>All posts</a></ul>"
    long = "<p>" + "A long section, with commas, and many words. " * 20
    body = f"<div>{long}</div>Between sections.<div>Short one.</div><div><h2>Sources</h2><ul><li><a href=c>The source</a></ul></div>"
    want = " ".join(["A long section, with commas, and many words."] * 20 + ["Between sections. Short one. Sources The source"])
    for page in (f"<body>{menu}<div>{body}</div></body>", f"<body><div>{menu}</div>{body}</body>", f"<article>{body}</article>"):
        assert pages.main_text(page) == want


def test_pages_keep_their_address(spark, tmp_path):
    rows = [(1, "https://a.example/x", "<p>One two"), (2, None, "<p>Three"), (3, "https://b.example/", None)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = pages.main_texts(spark, str(tmp_path))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect())) == [(1, rows[0][1], "One two", 7), (2, None, "Three", 5), (3, rows[2][1], "", 0)]


def test_deep_pages_and_headings_with_ids():
    """Elements that are never closed nest without end; ids made from headings do not make a section a side part."""
    words = "Some running text, with commas, in a paragraph."
    assert pages.main_text("<div>" * 100_000 + f"<p>{words}</p>") == words
    assert pages.main_text(f"<article><p>{words}</p>" + "<font><p>more" * 20_000).startswith(f"{words} more more")
    page = f'<article><h2 id="how-to-share-memory">Share it</h2><section id="cookie-handling"><p>{words}</p></section><div id="comments">Nice!</div></article>'
    assert pages.main_text(page) == f"Share it {words}"
