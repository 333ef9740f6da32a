FROM {detect_violations under corrected_policies}
