"""``DataFrame -> DataFrame`` analytics over the test table and its derivatives."""
