"""Jobs: each reads the landing tables under a root folder (or layers a job
wrote) and returns a DataFrame.  Query functions take ``(spark, root)``."""
