"""Machine learning jobs for student records: imputation, segmentation, linkage and scoring."""
