"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface.  ``queries`` applies
them to whole tables with production parameters; ``corpus_pipeline`` at the
repository top chains five of them.  Nothing else in the library imports this
package.
"""
