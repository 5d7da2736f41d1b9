"""Silver-to-stage jobs: data cleaning and maintenance of the stage partitions."""
