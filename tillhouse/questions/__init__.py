"""Route English-language questions from the analytics chat to reports and answer them in batch.

Rows of ``chat_questions`` with a template form the *catalog*: curated examples labelled with
a stored report. All other rows are *asked* questions, submitted by users.
"""
