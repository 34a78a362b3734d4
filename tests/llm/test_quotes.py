import random

from reviewlens.llm import quotes
from reviewlens.llm.quotes import first_messages, link_quotes, nearest_earlier, quote_level

# Made-up chat messages that quote each other.
ROWS = [
    (1, "a", "Shall we meet on Monday?"), (2, "a", "> Shall we meet\n> on monday?\nYes, at noon."),
    (3, "a", "> > Shall we meet on Monday?\n>> \n> Yes, at noon.\nFine."), (4, "a", "> Yes, at noon.\nToo early for me."),
    (5, "b", "Shall we meet on Monday?"), (6, "b", "> Shall we meet on Monday?\nNo."), (7, "b", "> never said\nWhat?"),
    (8, "b", None), (9, "b", ""), (10, None, "lone"), (11, None, "> lone\nindeed"), (12, "a", "Shall we meet on Monday?"),
    (13, "a", "> Shall we meet on Monday?"), (14, "b", ">" * 3000 + " deep"), (13, "a", "> Shall we meet on Monday?")]


def test_threads_and_own_words(spark):
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "message_id long, channel string, text string, body string")
    found = link_quotes(df, "channel").collect()
    assert len(found) == len(ROWS)
    assert {r.message_id: r.reply_to for r in found if r.reply_to} == {2: 1, 3: 2, 4: 2, 6: 5, 11: 10, 13: 12}
    assert {r.message_id for r in found if r.conversation_id == 1} == {1, 2, 3, 4}
    said = {r.message_id: r.text for r in found}
    assert said[3] == "Fine." and said[8] == "" and said[13] == "" and not any(">" in t for t in said.values())


# Made-up mails of two conversations in one mailbox; the replies quote only parts.
PART_ROWS = [
    (1, "Hello.\n\nThe roof leaks again. Who can\nrepair it?\n\nThe cellar is dry."), (2, "Hello.\n\nThe bus was late today.\nThe train too."),
    (3, "> The cellar is dry.\nGood."), (4, "> The roof leaks again. Who can\n> repair it?\nI can.\n> The cellar is dry.\nFor now."),
    (5, "> Hello.\n\n> The bus was late today.\n> The train too.\nAs always."), (6, "> The train too.\nNot mine."),
    (7, "> Who can repair\n> it?\nAsk Kim."), (8, "> > The train too.\nReally?"), (9, "> The moon is dry.\nWho said so?")]


def test_quotes_of_a_part_are_linked(spark):
    df = spark.createDataFrame([(i, "box", t) for i, t in PART_ROWS], "message_id long, channel string, text string")
    found = {r.message_id: r for r in link_quotes(df, "channel").collect()}
    assert {i: r.reply_to for i, r in found.items() if r.reply_to} == {3: 1, 4: 1, 5: 2, 6: 2, 7: 1, 8: 6}
    assert {i: r.conversation_id for i, r in found.items()} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 2, 6: 2, 7: 1, 8: 2, 9: 9}
    assert found[4].text == "I can.\nFor now."


# Made-up chat messages: the same answer in two conversations, quoted whole, with its own quote, and in part.
ANSWERS = [
    (1, "Is the shop open today?"), (2, "> Is the shop open today?\nYes, sure."), (3, "> Yes, sure.\nThanks."),
    (4, "Can you bring the ladder?"), (5, "> Can you bring the ladder?\nYes, sure."), (6, "> Yes, sure.\nGreat."),
    (7, "> > Is the shop open today?\n> Yes, sure.\nUntil when?"), (8, "Yes, sure. I forgot the key."), (9, "> Yes, sure.\n> Never mind.\nHm.")]


def test_equal_answers_stay_in_their_conversations(spark, monkeypatch):
    df = spark.createDataFrame([(i, "box", t) for i, t in ANSWERS], "message_id long, channel string, text string")
    for ranges in (2, 4, 512):
        monkeypatch.setattr(quotes, "ID_RANGES", ranges)
        found = {r.message_id: r for r in link_quotes(df, "channel").collect()}
        assert {i: r.reply_to for i, r in found.items() if r.reply_to} == {2: 1, 3: 2, 5: 4, 6: 5, 7: 2}
        assert {i: r.conversation_id for i, r in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 1, 8: 8, 9: 9}


def test_nearest_earlier_message_matches_brute_force(spark):
    choose = random.Random(3)
    known = [(choose.randrange(6) ** 2 % 5, i) for i in choose.sample(range(300), 120)]
    asked = [(choose.randrange(6), i) for i in range(0, 300, 2)]
    frame = lambda rows: spark.createDataFrame([(k, i, i // 40) for k, i in rows], "key long, message_id long, range int")
    found = {(r.key, r.message_id): (r.first, r.last) for r in nearest_earlier(frame(known), frame(asked)).collect()}
    expected = {(k, i): [j for key, j in known if key == k and j < i] for k, i in asked}
    assert found == {k: (min(v), max(v)) for k, v in expected.items() if v}


def test_levels():
    assert quote_level("> > >x > y") == (3, "x > y") and quote_level("a > b") == (0, "a > b") and quote_level("") == (0, "")


def test_empty_table(spark):
    assert link_quotes(spark.createDataFrame([], "message_id long, channel string, text string"), "channel").collect() == []


def test_chains_of_any_length_end_at_their_first_message(spark):
    links = [(i, i - 1) for i in range(1, 70)] + [(i, 100) for i in range(101, 120)]
    found = first_messages(spark.createDataFrame(links, "message_id long, reply_to long")).collect()
    assert {r.message_id: r.top for r in found} == {**{i: 0 for i in range(1, 70)}, **{i: 100 for i in range(101, 120)}}
    assert len(found) == len(links)
