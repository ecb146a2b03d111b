"""Study operators: DataFrame-to-DataFrame transformations over typed extract tables."""
