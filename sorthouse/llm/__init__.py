"""Operators that turn raw text and web pages into training data for language models.

Documents have the columns ``doc_id`` and ``text``; some operators also need ``lang`` and ``source``.
Pages have ``page_id``, ``url`` and ``html``. Extra columns may have any name: reports ignore them,
and operators that filter or repeat documents pass them through unchanged. Null text is treated as
empty, input text is never truncated, and an empty input produces an empty result.
"""
