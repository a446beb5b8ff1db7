"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (or web records) and returns a
DataFrame; ``ridelens.llm.jobs`` holds ready-made jobs ``job(spark, tables_root)``.
Nothing else in the library imports this package.
"""
