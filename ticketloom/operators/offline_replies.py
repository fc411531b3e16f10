"""Offline stand-ins for a language model that reply with the retrieved context."""

from ticketloom.operators.generation import LanguageModel, Prompt


def quote_context(question: Prompt) -> str:
    """Return the retrieved context verbatim as the reply."""
    return question.context


def quote_context_or_fail(question: Prompt) -> str:
    """Like ``quote_context``, but raise ``ValueError`` if the context is empty."""
    if not question.context:
        raise ValueError("the prompt has no context to answer from")
    return question.context


QUOTING_MODEL = LanguageModel.local("quote", quote_context)
STRICT_QUOTING_MODEL = LanguageModel.local("quote-or-fail", quote_context_or_fail)
