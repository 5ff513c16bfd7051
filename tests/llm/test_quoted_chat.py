from genrelab.llm.quoted_chat import link_quotations

# Made-up mails.
MAILS = [
    (1, 1, "Shall we meet on Monday morning?\nI bring the plans along."),
    (1, 2, "An unrelated first message here."),
    (1, 3, "On Monday, Ann wrote:\n> Shall we meet on Monday morning?\nYes, at nine o'clock please."),
    (1, 4, "> > shall we  meet on monday morning?\n> Yes, at nine o'clock please.\nAgreed then."),
    (1, 5, ">> Shall we meet on Monday morning?\n> This original is not in the list.\nToo early."),
    (2, 6, "> Shall we meet on Monday morning?\nWrong list."),
    (1, 7, None), (1, None, "> Shall we meet on Monday morning?"), (None, 8, "No list at all.")]


def test_replies_follow_their_originals(spark):
    found = link_quotations(spark.createDataFrame(MAILS, "list_id long, message_id long, text string"))
    assert {r.message.message_id: (r.conversation_id, r.answers, r.depth, r.text) for r in found.collect()} == {
        1: (1, None, 0, MAILS[0][2]), 2: (2, None, 0, MAILS[1][2]), 3: (1, 1, 1, "Yes, at nine o'clock please."),
        4: (1, 3, 2, "Agreed then."), 5: (1, 1, 1, "Too early."), 6: (6, None, 0, "Wrong list."), 7: (7, None, 0, ""),
        None: (None, None, 0, ""), 8: (8, None, 0, "No list at all.")}


def test_long_chain_and_empty_table(spark):
    rows = [(1, i, f"> Message number {i - 1} of this chain\nMessage number {i} of this chain") for i in range(40)]
    messages = spark.createDataFrame(rows, "list_id long, message_id long, text string")
    assert {(r.message.message_id, r.conversation_id, r.depth) for r in link_quotations(messages).collect()} == {(i, 0, i) for i in range(40)}
    assert link_quotations(messages.where("false")).count() == 0


def test_short_and_newly_wrapped_quotations(spark):
    # Made-up mails.
    mails = [
        (1, "Shall we meet on Monday morning, or is that too early for you?"), (2, "On Monday, Ann wrote:\n> Shall we meet on Monday morning, or\n> is that too early for you?\nYes, please"),
        (3, "> Yes, please\nGood."), (4, ">> Shall we meet on Monday morning, or is that too early for you?\n> Yes, please\nI come too."),
        (5, "No."), (6, "> Good.\nFine.\n> No.\nWhy?"), (7, "> On Monday, Bob wrote:\n>> No.\n> Fine. Why?\nSo.")]
    found = link_quotations(spark.createDataFrame([(1, *m) for m in mails], "list_id long, message_id long, text string"))
    answers = {r.message.message_id: r.answers for r in found.collect()}
    assert answers == {1: None, 2: 1, 3: 2, 4: 2, 5: None, 6: 3, 7: 6}


def test_a_passage_that_most_messages_share_is_split_into_ranges(spark):
    # Made-up mails: each says or quotes the same greeting, so the running maximum crosses many ranges.
    said = lambda i: i % 7 == 3
    mails = [(None if i % 2 else 1, i, "Good morning to all of you" if said(i) else "> Good morning to all of you\nThanks.") for i in range(400)]
    messages = spark.createDataFrame(mails, "list_id long, message_id long, text string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        answers = {r.message.message_id: r.answers for r in link_quotations(messages).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert answers == {i: None if said(i) else max((j for j in range(i % 2, i, 2) if said(j)), default=None) for i in range(400)}
