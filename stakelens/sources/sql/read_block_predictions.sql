SELECT response_id, position, proposer_index, slot, predicted_client AS best_guess_single
FROM ${delivered_blocks}
