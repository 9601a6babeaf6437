-- Every stored activity row, repeats included, with its 25 columns.
SELECT * FROM activities
