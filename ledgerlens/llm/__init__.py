"""Operations on text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` holds the jobs that read
tables from a folder.  Nothing else in the library imports this subpackage.
"""
