"""What the random field adds to the fixed patterns, on sentences that it has not seen."""

import re
import time

from tickstream.llm import personal_data

# made up for the test; addresses and numbers come from the ranges set aside for examples
LABELLED = """
drop a line to <email lucy at example dot net> by Friday
My mail is <email p.king (at) example (dot) com>.
ask <email desk [at] example.org> for a copy
reports go to <email lab at bio dot example dot edu> every week
<email news(at)example.net> has the list
contact <email max_r @ example.com> first
Bitte an <email paul (at) example (punkt) de> senden
call <phone 555-0173> before lunch
Tel. <phone (555) 010-6622> is the front desk
phone <phone 555.010.9081> rings twice
ring <phone 020 7946 0777> for a table
mobile <phone 07700 900456> or the bell
Telefon <phone 030/5550191> bis acht
my number is <phone 555 0128> again
dial <phone 1-555-010-7654> and wait
card <card 5555.5555.5555.4444> was stolen
visa <card 4111/1111/1111/1111> was refused
her card is <card 4012 - 8888 - 8888 - 1881> from June
credit card <card 5105_1051_0510_5100> works
server <ip 198.51.100[.]23> is down
host <ip 2001:db8::42> is new
ping <ip 203 . 0 . 113 . 61> twice
blocked <ip 2001:db8:1:2:3:4:5:6> this morning
we sat at the table and looked at the sea
a dot at the end of the line
in 1987 about 4,300 people lived there
order 8812093 left on 04.11.2022 at 16:20
version 3.11.2 came after 3.11.1
page 44 of 120 is blank
item 9870157079875996 is sold out
it costs 2 500 euros or 2 700 dollars
from 2001 to 2007 the team won 5 titles
mix 200 g sugar with 2 eggs
the match ended 4 - 1 in front of 20 000 fans
flight 812 lands at 07:55
am 12. April 2019 um 9:15 Uhr
an ordinary sentence without any numbers
"""


def labelled(line):
    """The text of a line without its marks, and the spans that they give."""
    text, spans = "", []
    for kind, marked, plain in re.findall(r"<(\w+) ([^>]*)>|([^<]+)", line):
        if marked:
            spans.append((f"likely_{kind}", len(text), len(text) + len(marked)))
        text += marked or plain
    return text, spans


def found(spark, texts, model):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs, model).collect()
    return {row.doc_id: [tuple(span) for span in row.spans] for row in rows}


def test_other_forms_in_unseen_sentences(spark):
    texts, wanted = zip(*map(labelled, LABELLED.strip().splitlines()), strict=True)
    got = found(spark, texts, personal_data.learn_forms())
    want = {(row, *span) for row, spans in enumerate(wanted) for span in spans}
    have = {(row, *span) for row, spans in got.items() for span in spans}
    print(sorted((texts[r][a:b], k) for r, k, a, b in want - have), sorted((texts[r][a:b], k) for r, k, a, b in have - want))
    assert len(want & have) >= 0.85 * len(want)
    assert len(want & have) >= 0.85 * len(have)


def test_spans_lie_at_code_points_and_leave_pattern_matches_alone(spark):
    text = "Größe é 日本 call 555-0142 or ann@example.com, é write to ann at example dot com."
    spans = found(spark, [text, None, ""], personal_data.learn_forms())
    assert [(kind, text[a:b]) for kind, a, b in spans[0]] == [
        ("likely_phone", "555-0142"), ("email", "ann@example.com"), ("likely_email", "ann at example dot com"),
    ]
    assert spans[1] == spans[2] == []


def test_model_without_examples_finds_nothing(spark):
    assert found(spark, ["call 555-0142"], personal_data.learn_forms([])) == {0: []}


def test_time_grows_with_the_number_of_finds(spark):
    model = personal_data.learn_forms()

    def seconds(count):
        start = time.monotonic()
        assert len(found(spark, ["call 555-0142 now or later, " * count], model)[0]) == count
        return time.monotonic() - start

    seconds(10)
    assert seconds(40_000) < 12 * max(seconds(10_000), 0.5)
