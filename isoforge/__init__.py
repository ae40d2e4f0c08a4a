"""isoforge: bacterial isolate sequencing and assembly as Spark DataFrame jobs.

Run catalogues, sample sheets, reads, contigs, assembly graphs and alignments are
DataFrames keyed by sample, so one Spark job takes a whole cohort from run selection
through read quality control, k-mer work, consensus, polishing and metrics.

Layout:
    sources    import and export jobs for CSV, FASTQ, FASTA, SAM, GFA and result stores
    functions  column expressions shared by the operators (DNA, names, paths, qualities)
    operators  DataFrame -> DataFrame building blocks
    plans      jobs that read a folder of tables and run an operator chain
    streaming  Structured Streaming versions of the ingest and sheet jobs
"""

__version__ = "0.1.0"
