"""Text-corpus operators: preparing web pages and documents for language-model training.

Each module holds one operator with its general interface and, at its end, the
ready-made job over a data folder.  Nothing else in the library imports this
package.
"""
