"""The jobs and reports.  Each job is a function of a SparkSession and the
folder that holds the input tables; reference SQL for checking a job sits
beside it as a module-level constant."""
