"""Prompts, completions and learned spans of conversations made up for the test."""

from __future__ import annotations

from metermill.llm.preferences import preference_rows

SCHEMA = "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt int"


def turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def learned(text, spans):
    return [text[s.begin : s.begin + s.length] for s in spans]


def test_preference_rows(spark):
    ask, yes, no, more = ("user", "Ask é?"), ("assistant", "Yes."), ("assistant", "No."), ("user", "More")
    rows = [
        (1, [ask, yes, more, yes], [ask, yes, more, no], 0),
        (2, [ask, yes], [ask, no, more, no], 0),
        (3, [ask], [ask, yes], 0),
        (4, [ask, yes], [ask, yes], 0),
        (5, None, [(None, None), None], 0),
        (None, [], [], None),
    ]
    got = {r.conv_id: r for r in preference_rows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].prompt == turn(*ask) + turn(*yes) + turn(*more) and got[1].chosen == turn(*yes) and got[1].rejected == turn(*no)
    assert learned(got[2].rejected, got[2].rejected_learned) == ["No.<|im_end|>"] * 2
    assert learned(got[2].chosen, got[2].chosen_learned) == ["Yes.<|im_end|>"]
    assert (got[3].n_shared, got[3].chosen, got[3].rejected) == (1, "", turn(*yes))
    assert (got[4].n_shared, got[4].chosen, got[4].rejected) == (2, "", "")
    assert (got[5].prompt, got[5].rejected, got[5].rejected_learned) == ("", turn("user", ""), [])
    assert got[None].prompt == "" and len(got) == 6
