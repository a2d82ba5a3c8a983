"""Operations for preparing language-model training data, as Spark jobs over a corpus.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a corpus folder.  Nothing else in the library
imports this subpackage.
"""
