"""Prepare a text corpus for language model training.

Most operators take documents with an integer `doc_id` and a `text`, and handle edge cases alike:

- Null text is treated as empty. Each text is loaded in full, so it must fit in a task's memory.
- A document is identified by its id and text. Rows that duplicate both count as one document, and
  each row receives that document's result.
- Null ids sort last. Different texts with the same id are ordered deterministically.
- Operators that add columns or filter rows pass all other columns through, except that an output
  column overwrites an input column of the same name. Operators that generate their own rows
  (classes, chunks) ignore the other columns.
- Empty input produces an empty result with the usual schema.

Operators for conversations, sources and vectors document their own rules.

Nothing else in the library imports this package.
"""
