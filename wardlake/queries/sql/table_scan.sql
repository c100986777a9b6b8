FROM admission_valid
