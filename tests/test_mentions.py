"""Sentences, place and person mentions, facts and routing."""

import brute
from newsflow.operators import mentions as M
from newsflow.sources.tables import read_table

# Made-up Russian article: names, initials, an abbreviation dot, inflected places, a surname
# inside a place name, sentences glued without a space, and a sentence with no entity.
TEXT = ("Вчера Иван Петров посетил Мамаев курган. В планетарии выступила Анна Смирнова. "
        "Об этом сообщил И. И. Сидоров. Дом Павлова закрыт. Библиотека им. Горького открыта. "
        "Завтра будет дождь.конец.Начало! Ольга Андреевна Харшумова была в сквере литейщиков?! "
        "Петров, Сидоров и Иванов молчали.")
PHRASES = [(1, "places", "мамаев курган"), (2, "places", "планетарий"), (3, "places", "дом павлова"),
           (4, "places", "библиотека им. горького"), (5, "places", "сквер литейщиков"),
           (6, "places", "курган")]


def frames(spark):
    news = spark.createDataFrame([(1, TEXT), (2, ""), (3, "   ")], "news_id long, text string")
    phrases = spark.createDataFrame(PHRASES, "phrase_id long, kind string, phrase string")
    return news, phrases


def test_sentences(spark):
    news, _ = frames(spark)
    got = [r.sentence for r in M.split_sentences(news).orderBy("news_id", "sentence_no").collect()]
    assert got == brute.sentences(TEXT)
    assert got[4] == "Библиотека им. Горького открыта."
    assert got[6:8] == ["конец.", "Начало!"]
    assert got[8] == "Ольга Андреевна Харшумова была в сквере литейщиков?!"


def test_places_and_names(spark):
    news, phrases = frames(spark)
    sents, places, names = M.mentions_of(news, phrases)
    pl = {(r.sentence_no, r.token_no, r.place) for r in places.collect()}
    # 'мамаев курган' wins over the shorter 'курган' starting inside it.
    assert pl == {(1, 5, "мамаев курган"), (2, 2, "планетарий"), (4, 1, "дом павлова"),
                  (5, 1, "библиотека им. горького"), (9, 6, "сквер литейщиков")}
    nm = {(r.sentence_no, r.word_no, r.person) for r in names.collect()}
    # 'Дом Павлова' overlaps a place and is dropped; comma-separated surnames are no run.
    assert nm == {(1, 2, "Иван Петров"), (2, 4, "Анна Смирнова"), (3, 4, "И. И. Сидоров"),
                  (9, 1, "Ольга Андреевна Харшумова")}
    facts = {(r.sentence_no, r.person, r.place) for r in M.extract_facts(names, places).collect()}
    assert (4, None, "дом павлова") in facts and (3, "И. И. Сидоров", None) in facts
    routed = {(r.sentence_no, r.kind) for r in M.route_mentions(M.extract_facts(names, places)).collect()}
    assert routed == {(1, "person"), (1, "place"), (2, "person"), (2, "place"), (3, "person"),
                      (4, "place"), (5, "place"), (9, "person"), (9, "place")}
    single = {(r.sentence_no, r.person, r.place) for r in M.single_entity_facts(names, places).collect()}
    assert single == {(3, "И. И. Сидоров", None), (4, None, "дом павлова"),
                      (5, None, "библиотека им. горького")}


def test_against_brute_force(spark, odd):
    news = read_table(spark, odd, "news")
    phrases = read_table(spark, odd, "place_phrases")
    sents, places, _ = M.mentions_of(news, phrases)
    want_s = {}
    for r in news.collect():
        for i, s in enumerate(brute.sentences(r.text or ""), 1):
            want_s[(r.news_id, i)] = s
    got_s = {(r.news_id, r.sentence_no): r.sentence for r in sents.collect()}
    assert got_s == want_s
    gaz = [(r.phrase_id, r.phrase) for r in phrases.collect()]
    want_p = {(k[0], k[1], tok, pid) for k, s in want_s.items() for tok, pid, _ in brute.place_matches(s, gaz)}
    got_p = {(r.news_id, r.sentence_no, r.token_no, r.phrase_id) for r in places.collect()}
    assert got_p == want_p


def test_fleeting_vowels(spark):
    # Made-up sentences with oblique forms whose stem loses a vowel.
    news = spark.createDataFrame([(1, "Мы были на Центральном рынке. В старом углу темно. Рынок закрыт.")],
                                 "news_id long, text string")
    phrases = spark.createDataFrame([(1, "places", "центральный рынок"), (2, "places", "старый угол"),
                                     (3, "places", "рынок")], "phrase_id long, kind string, phrase string")
    sents = M.split_sentences(news)
    plain = {(r.sentence_no, r.place) for r in M.place_mentions(sents, phrases).collect()}
    anyform = {(r.sentence_no, r.token_no, r.place) for r in M.place_mentions_any_form(sents, phrases).collect()}
    assert plain == {(3, "рынок")}
    assert anyform == {(1, 4, "центральный рынок"), (2, 2, "старый угол"), (3, 1, "рынок")}


def test_names_in_any_form(spark):
    # Made-up sentences: a full name in nominative and instrumental case, a lone tracked
    # surname in the genitive, a surname that is part of a place name, and an indeclinable one.
    news = spark.createDataFrame([(1, "Ольга Харшумова приехала. Встреча с Ольгой Харшумовой прошла. "
                                      "Харшумовой сообщили новость. Дом Харшумова закрыт. "
                                      "Сергей Парсавых выступил. Парсавых ушёл.")],
                                 "news_id long, text string")
    persons = spark.createDataFrame([(1, "Харшумова "), (2, "харшумова"), (3, None), (4, "Парсавев")],
                                    "person_id long, surname string")
    phrases = spark.createDataFrame([(1, "places", "дом харшумова")], "phrase_id long, kind string, phrase string")
    sents, places, _ = M.mentions_of(news, phrases)
    got = {(r.sentence_no, r.word_no, r.person, r.form)
           for r in M.person_names_any_form(sents, places, persons).collect()}
    assert got == {(1, 1, "Ольга Харшумова", "Ольга Харшумова"),
                   (2, 3, "Ольга Харшумова", "Ольгой Харшумовой"),
                   (3, 1, "Харшумова", "Харшумовой"),
                   (5, 1, "Сергей Парсавых", "Сергей Парсавых")}


def test_im_dot_in_any_case(spark):
    # Made-up text: the abbreviation 'им.' written in three cases, and a sentence-final 'Рим.'.
    news = spark.createDataFrame([(1, "Сад им. Корнеевой. Парк Им. Горького. ПАРК ИМ. ЛЕНИНА. Был в Рим. Дом.")],
                                 "news_id long, text string")
    got = [r.sentence for r in M.split_sentences(news).orderBy("sentence_no").collect()]
    assert got == ["Сад им. Корнеевой.", "Парк Им. Горького.", "ПАРК ИМ. ЛЕНИНА.", "Был в Рим.", "Дом."]
    assert got == brute.sentences("Сад им. Корнеевой. Парк Им. Горького. ПАРК ИМ. ЛЕНИНА. Был в Рим. Дом.")


def test_person_names_against_brute_force(spark, odd):
    news = read_table(spark, odd, "news")
    phrases = read_table(spark, odd, "place_phrases")
    sents, places, names = M.mentions_of(news, phrases)
    gaz = [(r.phrase_id, r.phrase) for r in phrases.collect()]
    want = set()
    for r in sents.collect():
        spans = [(tok, tok + len(brute.stems(ph)) - 1) for tok, _, ph in brute.place_matches(r.sentence, gaz)]
        for word_no, name in brute.person_names(r.sentence, spans):
            want.add((r.news_id, r.sentence_no, word_no, name))
    got = {(r.news_id, r.sentence_no, r.word_no, r.person) for r in names.collect()}
    assert got == want


def test_places_of_a_long_list(spark, small, monkeypatch):
    """First words of places are looked up inside sentences only if there are few; matches are the same."""
    news, phrases = (read_table(spark, small, name) for name in ("news", "place_phrases"))
    few = M.place_mentions(M.split_sentences(news), phrases)
    monkeypatch.setattr(M, "MAX_FIRST_STEMS", 0)
    many = M.place_mentions(M.split_sentences(news), phrases)
    assert not few.isEmpty() and few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()
