import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from branchtally.llm.language import (
    extract_declared_language,
    fit_profiles,
    identify_languages,
    extract_visible_text,
)
from branchtally.llm.queries import corpus_languages, read_table
from tests.llm.corpora import documents, generate_text, read_sample_rows
from tests.tables import create_df, collect_sorted_rows

SYLLABLES = {"de": ("sch", "ung", "ei", "kr"), "fr": ("eau", "oi", "é", "qu")}


@pytest.fixture(scope="module")
def profiles(spark):
    """Fit profiles for two languages in which the word "taxi" is equally common."""
    rng = random.Random(1)
    rows = [
        (
            language,
            generate_text(rng, 2000, syllables).encode()[:9000].decode(errors="ignore"),
        )
        for language, syllables in SYLLABLES.items()
    ]
    rows += [(language, "taxi " * 50) for language in SYLLABLES] + [
        (None, "zzz"),
        ("de", None),
    ]
    return fit_profiles(create_df(spark, "lang string, text string", rows))


def test_url_and_declared_language_resolve_ambiguous_text(spark, profiles, draw):
    german, french = (
        generate_text(draw, 30, syllables) for syllables in SYLLABLES.values()
    )
    context_pages = [
        (german, "https://a.alpha.test/", None),
        (french, "http://a.beta.test/x", None),
    ] * 40
    context_pages += [(french, "https://fr.alpha.test/", None)] * 20 + [
        (german, "other.test", None)
    ] * 20
    cases = [
        ("taxi", "https://user@A.alpha.test:8080/?q", None, "de", True),
        ("taxi", "https://fr.alpha.test/", None, "fr", True),
        ("taxi", "https://unseen.beta.test/", None, "fr", True),
        ("taxi", "https://gamma.example/", "FR", "fr", True),
        ("taxi", "https://example.de/", None, "de", True),
        (german, "https://a.beta.test/", "fr", "de", True),
        (
            "Совсем другой язык и другое письмо",
            "https://a.alpha.test/",
            "de",
            "und",
            False,
        ),
    ]
    rows = [
        (i, *case[:3])
        for i, case in enumerate([*cases, ("taxi", None, None), *context_pages])
    ]
    pages_df = create_df(spark, "n int, text string, url string, tag string", rows)
    actual = collect_sorted_rows(
        identify_languages(pages_df, profiles, address="url", declared="tag"),
        "n",
        "language",
        "accepted",
    )
    assert [row[1:] for row in actual[: len(cases)]] == [case[3:] for case in cases]
    assert not actual[len(cases)][2]


def test_handles_edge_case_rows(spark, profiles):
    long_text = "schung eikr " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, "eauoi qué"),
        (5, long_text),
        (5, long_text),
    ]
    result_df = identify_languages(documents(spark, rows), profiles, wanted=["de"])
    undetermined = [(doc_id, "und", 0, False, "extra") for doc_id in (1, 2, 3)]
    expected = [
        (None, "fr", 1, False, "extra"),
        *undetermined,
        *[(5, "de", 1, True, "extra")] * 2,
    ]
    assert (
        collect_sorted_rows(
            result_df.selectExpr(
                "doc_id", "language", "round(confidence)", "accepted", "host"
            )
        )
        == expected
    )


def test_posteriors_match_reference_implementation(spark, draw):
    def hash_trigrams(text: str) -> list[int]:
        words = (
            b"\0" + word.encode() + b"\0"
            for word in re.findall(r"[^\W\d_]+", text.lower())
        )
        codes = (
            int.from_bytes(word[offset : offset + 3])
            for word in words
            for offset in range(len(word) - 2)
        )
        return [code * 0x9E3779B1 % 2**32 >> 16 for code in codes]

    train_texts = {
        language: generate_text(draw, 300, (*syllables, "ta"))
        for language, syllables in SYLLABLES.items()
    }
    trigram_counts = [Counter(hash_trigrams(text)) for text in train_texts.values()]

    def compute_page_probs(text: str, host: str, tag: str | None) -> np.ndarray:
        odds = np.array(
            [20 ** (tag == "de") * 5 ** host.endswith(".de"), 20 ** (tag == "fr"), 1.0]
        )
        for trigram in hash_trigrams(text):
            probs = np.array(
                [
                    (counts[trigram] + 2**-16) / (counts.total() + 1)
                    for counts in trigram_counts
                ]
            )
            odds *= np.append(
                0.8 * probs + 0.15 * probs.mean() + 0.05 / 2**16,
                0.5 * probs.mean() + 0.5 / 2**16,
            ) ** (1 / 3)
        return odds / odds.sum()

    hosts = ["a.one.de", "b.one.de", "a.two.de", "a.one.test"]
    texts = (generate_text(draw, 1, ("ta", "ta", "ei", "oi")) for _ in range(40))
    pages = [
        (text, draw.choice(hosts), draw.choice([None, None, "de", "fr"]))
        for text in texts
    ]
    page_probs = [compute_page_probs(*page) for page in pages]
    expected = []
    for i, (_, host, _) in enumerate(pages):
        prior = np.full(3, 1 / 3)
        for host_suffix in ("", host.split(".", 2)[2], host.split(".", 1)[1], host):
            other_probs = [
                page_probs[n]
                for n, page in enumerate(pages)
                if n != i and page[1].endswith(host_suffix)
            ]
            prior = (sum(other_probs) + 8 * prior) / (len(other_probs) + 8)
        posterior = page_probs[i] * prior / math.fsum(page_probs[i] * prior)
        expected.append(
            (
                i,
                ["de", "fr", "und"][posterior.argmax()],
                pytest.approx(posterior.max(), rel=1e-4),
            )
        )

    profiles = fit_profiles(
        create_df(spark, "lang string, text string", list(train_texts.items()))
    )
    pages_df = create_df(
        spark,
        "n int, text string, url string, tag string",
        [(n, *page) for n, page in enumerate(pages)],
    )
    result_df = identify_languages(pages_df, profiles, address="url", declared="tag")
    assert collect_sorted_rows(result_df, "n", "language", "confidence") == expected


def test_breaks_ties_by_language_code(spark):
    identical_profiles = fit_profiles(
        create_df(
            spark,
            "lang string, text string",
            [("sr", "dobar dan"), ("hr", "dobar dan")],
        )
    )
    result_df = identify_languages(
        documents(spark, {1: "dobar dan"}), identical_profiles
    )
    assert collect_sorted_rows(result_df, "language", "accepted") == [("hr", False)]


def test_identifies_held_out_documents_and_leaves_unseen_related_languages_undetermined(
    spark, sample_dir
):
    # Synthetic news text in Italian and Dutch.
    unseen_language_texts = [
        "Il governo ha presentato ieri una nuova legge sulla scuola, che dovrebbe aiutare gli studenti e le famiglie.",
        "De regering heeft gisteren een nieuwe wet over het onderwijs voorgesteld, die de leerlingen moet helpen.",
    ]
    corpus_df = read_table(spark, sample_dir, "documents")
    held_out_df = corpus_df.where("doc_id % 2 = 1").select("lang", "text")
    text_by_language = {
        lang: text
        for lang, text in collect_sorted_rows(held_out_df)
        if len(text) > 1000
    }
    edge_cases = [
        ("de", text_by_language["de"][:700] + text_by_language["fr"][:400]),
        *(("und", text) for text in unseen_language_texts),
    ]
    held_out_df = held_out_df.union(
        create_df(spark, "lang string, text string", edge_cases)
    )
    predictions = collect_sorted_rows(
        identify_languages(
            held_out_df, fit_profiles(corpus_df.where("doc_id % 2 = 0"))
        ),
        "lang",
        "language",
    )
    assert [row for row in predictions if "und" in row] == [("und", "und")] * 2
    assert sum(label == language for label, language in predictions) > 0.99 * len(
        predictions
    )


def test_empty_tables(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    empty_profiles = fit_profiles(create_df(spark, "lang string, text string", []))
    result_df = identify_languages(documents(spark, {1: "a"}), empty_profiles)
    assert collect_sorted_rows(result_df, "language", "accepted") == [("und", False)]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        (
            1,
            '<HTML class="x" LANG="de-AT"><script>a="</p>"</script><nav>menu</nav><!-- c -->Wort&amp;<br></html>',
        ),
        (2, '<meta http-equiv="Content-Language" content="fr"><p>mot<style>unclosed'),
        (3, None),
    ]
    extracted_df = create_df(spark, "n int, html string", pages).select(
        "n", extract_visible_text("html"), extract_declared_language("html")
    )
    assert [
        (text.strip(), tag) for _, text, tag in collect_sorted_rows(extracted_df)
    ] == [("Wort", "de"), ("mot", "fr"), ("", "")]


def test_accuracy_on_held_out_pages(spark, sample_dir):
    predictions = collect_sorted_rows(
        corpus_languages(spark, sample_dir), "doc_id", "page_id", "language"
    )
    labels = {
        (doc_id, None): lang
        for doc_id, lang in read_sample_rows(sample_dir, "documents", "doc_id", "lang")
    }
    labels |= {
        (None, page_id): url.split("/")[3]
        for page_id, url in read_sample_rows(sample_dir, "pages", "page_id", "url")
    }
    assert len(predictions) == len(labels)
    for id_index in (0, 1):
        is_correct = [
            row[2] == labels[row[:2]]
            for row in predictions
            if row[id_index] is not None
        ]
        assert sum(is_correct) / len(is_correct) > 0.97
