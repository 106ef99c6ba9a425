"""Training-data preparation: operators over tables of documents and web pages.

Each module holds one operator with its own general interface, and a function
``run_<job>(spark, data_dir)`` that applies it to the whole table of a folder.
"""
